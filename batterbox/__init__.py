"""batterbox: batter-versus-pitcher plate-appearance analytics on Spark.

The package turns landed pitch-level extracts into one row per plate appearance,
derives game-state, trailing-window, platoon, head-to-head and ballpark features
with native DataFrame aggregations, windows and joins, and trains and scores a
14-class outcome network with NumPy inside Spark tasks.

Subpackages:

* ``sources``   - reading and writing extracts, CSV/JSON exchange, saved pages, state.
* ``functions`` - column expressions (outcome codes, weights, encodings).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs composed from the operators.
* ``streaming`` - incremental maintenance from a stream of landed rows.
* ``model``     - split, assemble, train, score and evaluate the network.
"""

__version__ = "0.1.0"
