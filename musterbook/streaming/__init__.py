"""Streaming jobs that process files as they arrive in a source directory.

A job processes the available files and returns its result, or keeps running with
``Pace(every=...)``. When restarted with the same target, it resumes from its checkpoint.

Exports can be duplicated or arrive days late, so no job uses a watermark, which would drop rows.
State that must be retained indefinitely is kept in Parquet tables instead of the state store.
"""

from musterbook.streaming.avatars import stream_avatar_flags
from musterbook.streaming.feed import stream_change_windows, stream_feed_ingest
from musterbook.streaming.lockouts import stream_activity_after_disable
from musterbook.streaming.mirror import sync_stream
from musterbook.streaming.runner import Pace
from musterbook.streaming.status import stream_status_changes
from musterbook.streaming.tracker import stream_leaver_activity, stream_tracker_metrics

__all__ = [
    "Pace",
    "stream_activity_after_disable",
    "stream_avatar_flags",
    "stream_change_windows",
    "stream_feed_ingest",
    "stream_leaver_activity",
    "stream_status_changes",
    "stream_tracker_metrics",
    "sync_stream",
]
