"""tallystream: event-time order totals on Spark.

Decodes JSON order messages, stamps event times, totals amounts per country in
tumbling event-time windows with a bounded-delay watermark, and replays
historical order files onto a new timeline.  The same DataFrame transforms
serve batch tables and Structured Streaming queries.
"""

from tallystream.config import (
    DELAY_MS,
    WINDOW_MS,
    resolve_now,
    shared_dir,
    use_utc,
)

__all__ = ["DELAY_MS", "WINDOW_MS", "resolve_now", "shared_dir", "use_utc"]
