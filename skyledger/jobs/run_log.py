"""Job run history: a directory with one JSON line per run, readable by `spark.read.json`."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from skyledger.files import SharedPath


@contextmanager
def logged_run(run_log: SharedPath, job: str) -> Iterator[dict]:
    """Log a block's start time, duration and status, plus any fields added to the yielded entry.

    The entry is written without a Spark job, so it is recorded even when Spark jobs fail.
    """
    started_at = datetime.now(timezone.utc)
    start_monotonic = time.monotonic()
    entry = {"job": job, "started_at": started_at.isoformat(), "status": "failed"}
    try:
        yield entry
        entry["status"] = "succeeded"
    except Exception as error:
        entry["error"] = f"{type(error).__name__}: {error}".partition("\n")[0]
        raise
    finally:
        entry["duration_seconds"] = round(time.monotonic() - start_monotonic, 3)
        file_name = f"{started_at:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}.json"
        (run_log / file_name).write_text(json.dumps(entry) + "\n")
