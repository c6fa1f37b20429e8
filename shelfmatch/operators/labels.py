"""Labels for the positional attribute slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS

# Label for slots missing from the label map: "not applicable".
DEFAULT_LABEL = "NAO SE APLICA"

# Placeholder for a null value in a labelled slot.
NULL_TEXT = "None"


def build_label_map(entries: DataFrame) -> DataFrame:
    """Return one row per ``categoria`` with its six ``labels``. For duplicates, keep the last entry without merging."""
    labels = F.array(
        *(F.coalesce(F.col("atributos")[slot], F.lit(DEFAULT_LABEL)) for slot in SLOTS)
    )
    valid_entries = entries.filter(F.col("categoria").isNotNull())
    return valid_entries.groupBy("categoria").agg(
        F.max_by(labels, "entry_no").alias("labels")
    )


def explode_slot_labels(labels: DataFrame) -> DataFrame:
    """Explode the label map into ``categoria, slot, label`` rows, with 1-based slot numbers."""
    exploded = labels.select("categoria", F.posexplode("labels").alias("at", "label"))
    return exploded.select("categoria", (F.col("at") + 1).alias("slot"), "label")


def slot_label(slot: Column | int) -> Column:
    """Return the label of a 1-based slot, for rows that are left-joined to the label map."""
    return F.coalesce(F.get("labels", slot - 1), F.lit(DEFAULT_LABEL))


def prefix_slots_with_labels(
    products: DataFrame, labels: DataFrame, null_text: str = NULL_TEXT
) -> DataFrame:
    """Rewrite each slot as ``LABEL: value``, looking up labels by an exact match on the row's category."""
    labelled_slots = {
        slot: F.concat(
            slot_label(slot_number), F.lit(": "), F.coalesce(slot, F.lit(null_text))
        )
        for slot_number, slot in enumerate(SLOTS, start=1)
    }
    return (
        products.join(labels, "categoria", "left")
        .withColumns(labelled_slots)
        .select(*products.columns)
    )
