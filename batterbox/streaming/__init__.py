"""Incremental maintenance of the PA table and its rollups from landed pitch files."""
