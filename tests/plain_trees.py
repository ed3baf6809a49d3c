"""Compute reference predictions in pure Python by traversing a saved model's trees."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq


def load_saved_model(registry, name):
    """Return a function that maps the eight features to each saved ensemble's weighted tree sum."""
    stages_dir = Path(registry.root, name, registry.card(name)["fichier"], "stages")
    scaler_dir, _, *ensemble_dirs = sorted(stages_dir.iterdir())
    [metadata_path] = scaler_dir.glob("metadata/part-*")
    statement = json.loads(metadata_path.read_text())["paramMap"]["statement"]
    moments = [
        tuple(map(float, pair))
        for pair in re.findall(r"- (\S+)D\) / (\S+)D", statement)
    ]
    ensembles = list(map(_load_ensemble, ensemble_dirs))

    def predict(features):
        scaled = [
            (value - mean) / stddev for value, (mean, stddev) in zip(features, moments)
        ]
        return [ensemble([*scaled, *features[len(scaled) :]]) for ensemble in ensembles]

    return predict


def _load_ensemble(stage):
    weights = {row[0]: row[2] for row in _rows(stage / "treesMetadata")}
    nodes = {(tree_id, node["id"]): node for tree_id, node in _rows(stage / "data")}

    def predict_tree(tree_id, features):
        node = nodes[tree_id, 0]
        while node["leftChild"] >= 0:
            split = node["split"]
            goes_left = (
                features[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0]
            )
            node = nodes[tree_id, node["leftChild" if goes_left else "rightChild"]]
        return node["prediction"]

    return lambda features: sum(
        weight * predict_tree(tree_id, features) for tree_id, weight in weights.items()
    )


def _rows(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
