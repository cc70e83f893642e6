"""Structured Streaming versions of the incremental jobs.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder (offsets, commits and aggregation state), and writes every
micro-batch through an idempotent sink: batch n always writes the folder
`batch=n`, replacing any attempt of the same batch, so a restart after a stop
neither loses nor double-counts rows.  A batch folder becomes visible to
readers only when its write commits.
"""
