"""Save and load fitted model arrays on any storage Spark can write to. Their size is fixed by the model's settings."""

import io

import numpy as np
import pyarrow as pa

from shelfmatch.sources.revisions import Revision


def commit_model(revision: Revision, kind: str, **arrays: np.ndarray) -> None:
    """Write the arrays to a revision and commit it. ``kind`` identifies the model type."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    revision.spark.createDataFrame(
        pa.table({"arrays": [buffer.getvalue()]})
    ).write.parquet(f"{revision.path}/model")
    revision.commit(kind=kind)


def read_model(revision: Revision, kind: str) -> dict[str, np.ndarray]:
    if revision.record().get("kind") != kind:
        raise ValueError(f"{revision.folder} holds no {kind}")
    npz_bytes = revision.spark.read.parquet(f"{revision.path}/model").first().arrays
    return dict(np.load(io.BytesIO(npz_bytes), allow_pickle=False))
