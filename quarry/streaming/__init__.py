"""Incremental jobs built on Structured Streaming."""

from quarry.streaming.changes import snapshot_version_path, start_account_change_stream
from quarry.streaming.webhooks import start_webhook_stream

__all__ = ["start_account_change_stream", "snapshot_version_path", "start_webhook_stream"]
