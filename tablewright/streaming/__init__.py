"""Structured Streaming jobs that keep a result current while input arrives.

Each job reads new input files as they land, keeps its own progress in a
checkpoint folder (below ``spark.checkpoint.dir`` unless given), and writes
its output so that a restart from the checkpoint neither loses nor repeats
rows.
"""
