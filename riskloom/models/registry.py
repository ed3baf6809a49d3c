"""Model registry for training runs, promoted models and their model cards.

Each model name has its own directory. Promotion saves the model and then adds a model card under
the next version number. The latest card acts as the ``production`` alias, so promotion is atomic
and earlier versions stay readable.
"""

import logging
import threading
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import FileSystemClient, Journal
from riskloom.sources.workspace import generate_output_path

logger = logging.getLogger(__name__)

NOT_TRAINED = "Non entraîné"
METRIC_LABELS = {"r2": "R²", "exactitude": "Accuracy"}

_RUN_SCHEMA = """
    modele string, essai int, date_entrainement timestamp, algorithme string,
    parametres map<string, string>, critere string, metriques map<string, double>,
    avant double, version int, resume string"""

# Serialises promotion checks for runs that finish concurrently.
_PROMOTION_LOCK = threading.Lock()


class ModelNotDeployed(LookupError):
    """Raised when the registry has no readable model for the requested name or version."""


@dataclass(frozen=True)
class Run:
    """A trained model (an MLlib pipeline or a JSON document) and its metadata.

    ``criterion`` names the metric on which it must beat the production model.
    """

    algorithm: str
    model: PipelineModel | dict
    criterion: str
    metrics: dict[str, float | None]
    parameters: dict = field(default_factory=dict)


class ModelRegistry:
    """A registry stored under ``root``. Defaults to a new, empty one in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or generate_output_path(spark, "models")
        self._files = FileSystemClient(spark)

    def submit(self, name: str, run: Run) -> int | None:
        """Record a run, and promote it if it is the first or strictly better than production.

        Returns the new version if the run was promoted, otherwise None.
        """
        with _PROMOTION_LOCK:
            return self._judge(name, run)

    def _judge(self, name: str, run: Run) -> int | None:
        baseline = self.baseline(name, run.criterion)
        score = run.metrics[run.criterion]
        entry = {
            "modele": name,
            "date_entrainement": datetime.now(UTC).isoformat(),
            "algorithme": run.algorithm,
            "parametres": run.parameters,
            "critere": run.criterion,
            "metriques": run.metrics,
        }
        version = None
        if baseline is None or (score is not None and score > baseline):
            cards = self._journal(name, "cards")
            version = cards.last_number() + 1
            artifact_path = f"models/v{version}-{uuid.uuid4().hex[:8]}"
            if isinstance(run.model, PipelineModel):
                run.model.save(f"{self.root}/{name}/{artifact_path}")
            else:
                artifact_path += ".json"
                self._files.publish_json(
                    f"{self.root}/{name}/{artifact_path}", run.model
                )
            cards.write(
                version, {**entry, "version": version, "fichier": artifact_path}
            )

        runs = self._journal(name, "runs")
        run_number = runs.last_number() + 1
        summary = self.summary(name)
        outcome = {
            "essai": run_number,
            "avant": baseline,
            "version": version,
            "resume": summary,
        }
        runs.write(run_number, {**entry, **outcome})
        logger.info(
            "Run %d of %s scored %s; production is %s", run_number, name, score, summary
        )
        return version

    def card(self, name: str, version: int | None = None) -> dict | None:
        """Return a version's model card (default: production), or None if missing or unreadable."""
        cards = self._journal(name, "cards")
        try:
            card = cards.read(version or cards.last_number())
        except (OSError, ValueError):
            return None
        required_keys = {"version", "algorithme", "critere", "metriques", "fichier"}
        return card if isinstance(card, dict) and required_keys <= card.keys() else None

    def is_deployed(self, name: str, version: int | None = None) -> bool:
        """Return whether a version (default: production) has both a model card and an artifact."""
        card = self.card(name, version)
        return card is not None and self._files.exists(
            f"{self.root}/{name}/{card['fichier']}"
        )

    def baseline(self, name: str, metric: str) -> float | None:
        """Return the production model's value for a metric, or None if no model is deployed."""
        return (
            self.card(name)["metriques"].get(metric) if self.is_deployed(name) else None
        )

    def load(self, name: str, version: int | None = None) -> PipelineModel | dict:
        """Load the saved model for a version (default: production)."""
        if not self.is_deployed(name, version):
            raise ModelNotDeployed(
                f"{self.root} holds no such model {name}; train it first."
            )
        path = f"{self.root}/{name}/{self.card(name, version)['fichier']}"
        return (
            self._files.read_json(path)
            if path.endswith(".json")
            else PipelineModel.load(path)
        )

    def summary(self, name: str) -> str:
        """Summarise the production model in one line, such as ``boosting v2 (R²=0.8806)``."""
        card = self.card(name)
        if card is None:
            return NOT_TRAINED
        score = card["metriques"].get(card["critere"])
        label = METRIC_LABELS.get(card["critere"], card["critere"])
        detail = "" if score is None else f" ({label}={score:.4f})"
        return f"{card['algorithme']} v{card['version']}{detail}"

    def runs(self, name: str) -> DataFrame:
        """Return all recorded runs, each with its baseline and the resulting production summary."""
        runs = self._journal(name, "runs")
        return self.spark.read.schema(_RUN_SCHEMA).json(
            [runs.folder] if runs.last_number() else []
        )

    def _journal(self, name: str, subdir: str) -> Journal:
        return Journal(self.spark, f"{self.root}/{name}/{subdir}")
