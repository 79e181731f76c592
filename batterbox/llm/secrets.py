"""Secret scans over versioned texts, with a ledger of what was scanned already."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table
from batterbox.llm.text import small_batches
from batterbox.session import path_exists, ship_package, work_dir

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")

#: Rule name and version. Raise a version when its rule changes: only that rule is scanned again.
RULES: dict[str, int] = {"assign": 1, "access": 1, "hex": 1}

REDACTED = "[SECRET]"
LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


def _assignments(text: str) -> list[tuple[int, int]]:
    """Credential assignments whose value has at least six characters."""
    return [m.span() for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]


def _runs(pattern: re.Pattern) -> Callable[[str], list[tuple[int, int]]]:
    return lambda text: [m.span() for m in pattern.finditer(text)]


_SCANNERS = {"assign": _assignments, "access": _runs(ACCESS_KEY), "hex": _runs(HEX_STRING)}


def scan(text: str, rule: str) -> list[tuple[int, int]]:
    """Spans (start, end) in code points that ``rule`` finds in a text, end exclusive."""
    return _SCANNERS[rule](text)


def _blob(text: str) -> F.Column:
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


def update_ledger(versions: DataFrame, ledger_path: str, rules: dict[str, int] | None = None) -> None:
    """Scan every blob and rule version that the ledger lacks, and add the findings to it.

    ``versions`` holds a ``text`` per historical version of any path.  Texts
    are addressed by their SHA-256, so equal versions are one blob; copies
    collapse before the shuffle.  The ledger has a row per blob and rule
    version, also where nothing was found.  Rows are appended as a whole job,
    so a stopped run leaves the ledger as it was and is simply run again.
    """
    spark = versions.sparkSession
    rules = rules or RULES
    ship_package(spark)
    texts = versions.select(_blob("text").alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(name) for name in rules])
    if path_exists(spark, ledger_path):
        current = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("version") == current[F.col("rule")])
        seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        unseen = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").select("blob", "text", unseen.alias("rules")).where("size(rules) > 0")
    else:
        blobs = blobs.withColumn("rules", wanted)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        schema = pa.schema([("blob", pa.string()), ("rule", pa.string()), ("version", pa.int32()), ("spans", spans_type)])
        for batch in small_batches(batches):
            rows = []
            for blob, text, missing in zip(*(column for column in batch.columns), strict=True):
                whole = text.as_py()
                for rule in missing.as_py():
                    spans = [{"start": a, "end": b} for a, b in scan(whole, rule)]
                    rows.append({"blob": blob.as_py(), "rule": rule, "version": rules[rule], "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema)

    blobs.select("blob", "text", "rules").mapInArrow(scanned, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)


def blob_findings(docs: DataFrame, ledger_path: str | None = None, rules: dict[str, int] | None = None) -> DataFrame:
    """One row per text with findings: ``blob``, ``found``: array of (start, rank, kind, end).

    Texts that the ledger at ``ledger_path`` lacks are scanned first; without a
    path a new ledger is made for this run.
    """
    spark = docs.sparkSession
    rules = rules or RULES
    ledger_path = ledger_path or work_dir(spark, "secret_ledger")
    update_ledger(docs, ledger_path, rules)
    order = F.create_map(*[F.lit(x) for rank, (name, version) in enumerate(rules.items()) for x in (f"{name}@{version}", rank)])
    rank = order[F.concat_ws("@", "rule", "version")]
    return (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        .where(rank.isNotNull() & (F.size("spans") > 0))
        .dropDuplicates(["blob", "rule", "version"])
        .select("blob", rank.alias("rank"), F.col("rule").alias("kind"), F.inline("spans"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found"))
    )


def find_secrets(docs: DataFrame, ledger_path: str | None = None, rules: dict[str, int] | None = None) -> DataFrame:
    """Findings of every document: ``doc_id``, ``found``: array of (start, rank, kind, end).

    ``found`` is ordered by start, then by the order of ``rules``; it is empty
    for null, empty and clean texts.  Pass a ``ledger_path`` to keep the ledger
    between runs.  Other columns are ignored; repeated rows each get their
    findings, and ``doc_id`` may be null or repeated.
    """
    found = blob_findings(docs, ledger_path, rules)
    paths = docs.select("doc_id", _blob("text").alias("blob"))
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("found", nothing).alias("found"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker and ``n_chars`` kept true.

    Overlapping findings are replaced as one.  Documents without findings stay
    as they are.  Findings belong to texts, so ``doc_id`` may be null or repeated.
    """
    findings = blob_findings(docs)
    joined = docs.join(findings, F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256) == findings["blob"], "left")
    found, text = findings["found"], docs["text"]
    # Walk the spans in order: the text kept so far, and the end of the last span.
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))

    def step(done, span):
        gap = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        marker = F.when(span["start"] >= done["at"], F.lit(REDACTED)).otherwise("")
        return F.struct(F.concat(done["kept"], gap, marker).alias("kept"), F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate(found, start, step, lambda done: F.concat(done["kept"], F.substr(text, done["at"] + 1)))
    changed = {"text": clean, "n_chars": F.length(clean)}
    return joined.select(
        *[F.when(found.isNotNull(), changed[c]).otherwise(docs[c]).alias(c) if c in changed else docs[c] for c in docs.columns]
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: findings of each kind, all spans as text, and their SHA-256."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    listed = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spans = F.array_join(listed, ",")
    return found.select("doc_id", *map(count, RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
