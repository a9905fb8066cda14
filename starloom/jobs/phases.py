"""Duration and failure logging for job phases."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def phase(name: str) -> Iterator[None]:
    """Log a phase's duration and any failure. Exceptions are re-raised so that later phases don't run."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error(
            "phase %s failed after %.1f s: %s",
            name,
            time.monotonic() - start_time,
            error,
        )
        raise
    log.info("phase %s took %.1f s", name, time.monotonic() - start_time)
