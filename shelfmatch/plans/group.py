"""Group the offers of a stored attribute index into products, and save the groups."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmatch.learning.evaluation import evaluate_groups
from shelfmatch.operators.grouping import group_offers
from shelfmatch.sources.revisions import new_revision
from shelfmatch.sources.scratch import scratch_scope, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GroupResult:
    """Result of grouping. ``quality`` holds the ``evaluate_groups`` metrics, or is empty if no verdicts were given."""

    groups: DataFrame
    quality: dict[str, float | None]


def save_groups(
    offers: DataFrame, output: str, verdicts: DataFrame | None = None
) -> GroupResult:
    """Write each offer's group to the table at ``output``. ``verdicts`` are used for evaluation only."""
    revision = new_revision(offers.sparkSession, output)
    with scratch_scope():
        groups = write_table(group_offers(offers), revision.path)
    metrics = (
        {} if verdicts is None else evaluate_groups(groups, verdicts).first().asDict()
    )
    revision.commit(**metrics)
    revision.hide_earlier()
    log.info(
        "saved the groups at %s; against the verdicts: %s",
        revision.path,
        metrics or "none given",
    )
    return GroupResult(groups, metrics)
