"""Log the metrics that a named query stores alongside its result."""

import logging

from ordertide.sources.tables import Table

log = logging.getLogger(__name__)


def log_metrics(metrics: Table) -> None:
    """Log a small metrics table, such as model and baseline scores."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s", metrics.path, [row.asDict() for row in metrics.read().collect()]
        )
