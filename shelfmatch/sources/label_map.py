"""Read the manually maintained JSON file that labels each category's attribute slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS
from shelfmatch.sources import filesystem
from shelfmatch.sources.csv_output import BYTE_ORDER_MARK
from shelfmatch.sources.scratch import materialize_with_metrics

_LABEL_FIELDS_DDL = ", ".join(f"{slot}: string" for slot in SLOTS)
ENTRY_SCHEMA = f"categoria string, atributos struct<{_LABEL_FIELDS_DDL}>"


class LabelMapError(ValueError):
    """Raised when the label map is not a single JSON array of entries."""


def read_label_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the label map entries as ``entry_no, categoria, atributos``.

    The file looks like ``[{"categoria": "SOFAS", "atributos": {"atributo_1": "LUGARES"}}]``. It is
    read eagerly, so a missing or malformed file fails here rather than partway through a report.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"there is no label map at {path}")
    text = F.ltrim("value", F.lit(BYTE_ORDER_MARK))
    # Wrap the array in an object so that trailing content or a schema mismatch sets ``_corrupt_record``.
    wrapped = F.concat(F.lit('{"entries": '), text, F.lit("}"))
    document = F.from_json(
        wrapped, f"entries array<struct<{ENTRY_SCHEMA}>>, _corrupt_record string"
    )
    parsed, metrics = materialize_with_metrics(
        spark.read.text(path, wholetext=True).select(document.alias("document")),
        "labels",
        files=F.count("*"),
        sound=F.count_if(
            F.col("document.entries").isNotNull()
            & F.col("document._corrupt_record").isNull()
        ),
    )
    if (metrics["files"], metrics["sound"]) != (1, 1):
        raise LabelMapError(
            f"{path} must be one file that holds a JSON array of categories and their labels"
        )
    exploded = parsed.select(F.posexplode("document.entries").alias("at", "entry"))
    return exploded.select((F.col("at") + 1).cast("long").alias("entry_no"), "entry.*")
