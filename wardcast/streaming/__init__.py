"""Streaming jobs that incrementally update tables as events and files arrive.

Events can arrive weeks late and must still be counted, so no watermark could ever close a window and
the state store would grow without bound. Running statistics are stored in Parquet tables instead.
Each micro-batch is aggregated into mergeable statistics and appended under its batch ID, which makes
replay after a failure idempotent.
"""
