"""Convert boosted trees to MLlib models that can be saved and applied like any pipeline stage."""

import json
import math
import time
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Model
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from riskloom.models.boosting import Tree
from riskloom.sources.files import FileSystemClient
from riskloom.sources.workspace import get_shared_root

# The Spark version whose model persistence format is written here. Later versions can read it too.
_LAYOUT_VERSION = "4.1.0"


def as_model(
    spark: SparkSession,
    model_type: type[Model],
    trees: Sequence[Tree],
    points: Sequence[np.ndarray],
    parameters: dict,
) -> Model:
    """Build an MLlib model from trained trees.

    PySpark has no constructor that takes trees, so they are saved in MLlib's format and loaded.
    """
    nodes = [
        {"treeID": np.int32(tree_id), "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _build_node_records(tree, points)
    ]
    trees_metadata = {
        "_1": np.arange(len(trees), dtype=np.int32),
        "_2": [_build_metadata_json(DecisionTreeRegressionModel, {}) for _ in trees],
        "_3": [float(tree.weight) for tree in trees],
    }
    metadata = _build_metadata_json(
        model_type, parameters, numFeatures=len(points), numTrees=len(trees)
    )
    model_files = {
        "metadata/part-00000": metadata.encode(),
        "data/part-00000.parquet": _to_parquet_bytes(pa.Table.from_pylist(nodes)),
        "treesMetadata/part-00000.parquet": _to_parquet_bytes(pa.table(trees_metadata)),
    }
    fs = FileSystemClient(spark)
    temp_dir, cleanup = fs.new_scratch_folder(get_shared_root(spark))
    try:
        for path, content in model_files.items():
            fs.create(f"{temp_dir}/{path}", content)
        return model_type.load(temp_dir)
    finally:
        cleanup()


def _build_node_records(tree: Tree, points: Sequence[np.ndarray]) -> list[dict]:
    """Convert a tree to MLlib node records.

    Split selection does not need sums of squares, so those and the impurities are saved as NaN.
    """

    def build_split_fields(
        gain: float, left: int, right: int, feature: int, threshold: list[float]
    ) -> dict:
        split = {
            "featureIndex": np.int32(feature),
            "leftCategoriesOrThreshold": np.array(threshold, float),
            "numCategories": np.int32(-1),
        }
        children = {"leftChild": np.int32(left), "rightChild": np.int32(right)}
        return {"gain": gain, **children, "split": split}

    nodes = [
        {
            "id": np.int32(node_id),
            "prediction": mean,
            "impurity": math.nan,
            "impurityStats": [count, count * mean, math.nan],
            "rawCount": int(count),
            **build_split_fields(-1.0, -1, -1, -1, []),
        }
        for node_id, (count, mean) in enumerate(zip(tree.counts, tree.means))
    ]
    for i, ((node_id, feature, split_bin), gain) in enumerate(
        zip(tree.splits, tree.gains)
    ):
        nodes[node_id] |= build_split_fields(
            gain, 2 * i + 1, 2 * i + 2, feature, [points[feature][split_bin]]
        )
    return nodes


def _build_metadata_json(
    model_type: type[Model], parameters: dict, **extra_metadata: int
) -> str:
    package = model_type.__module__.replace("pyspark", "org.apache.spark")
    metadata = {
        "class": f"{package}.{model_type.__name__}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": _LAYOUT_VERSION,
        "uid": f"{model_type.__name__}_{uuid.uuid4().hex[:12]}",
        "paramMap": parameters,
        "defaultParamMap": {"impurity": "variance"},
    }
    return json.dumps(metadata | extra_metadata)


def _to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()
