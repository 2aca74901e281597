"""Save and load model bundles: the fitted models, demographic encoding and metadata needed for scoring."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tillwise.models.churn import ChurnModel
from tillwise.models.value import ValueModel
from tillwise.operators.context import WEATHER_COUNTS
from tillwise.sources.filesystem import Location

_METADATA = "metadata.json"
_TREES = "churn_trees"
_ENCODING = "encoding"


@dataclass(frozen=True)
class Bundle:
    """Model artifacts. `defaults` supplies features that a request may omit. Scoring requests requires both models."""

    churn: ChurnModel
    encoding: DataFrame
    value: ValueModel | None = None
    defaults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(WEATHER_COUNTS, 0.0)
    )

    def save(self, path: str) -> None:
        """Save to a new directory. The metadata is written last, so its presence marks the bundle as complete."""
        folder = Location(self.encoding.sparkSession, path)
        self.churn.trees.save(str(folder / _TREES))
        self.encoding.write.parquet(str(folder / _ENCODING))
        (folder / _METADATA).create_text(self._metadata())

    @property
    def fingerprint(self) -> str:
        """Hash identifying the bundle's models, threshold and defaults."""
        return hashlib.sha256(self._metadata().encode()).hexdigest()[:16]

    def _metadata(self) -> str:
        metadata = {
            "churn_features": self.churn.features,
            "churn_threshold": self.churn.threshold,
            "churn_version": self.churn.version,
            "defaults": dict(self.defaults),
            "value_model": self.value and asdict(self.value),
        }
        return json.dumps(metadata, indent=2)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load a saved bundle. Raises FileNotFoundError if any artifact is missing."""
        folder = Location(spark, path)
        missing = {_METADATA, _TREES, _ENCODING} - set(folder.child_names())
        if missing:
            raise FileNotFoundError(
                f"The bundle {folder} lacks {', '.join(sorted(missing))}"
            )
        metadata = json.loads((folder / _METADATA).read_text())
        churn_model = ChurnModel(
            GBTClassificationModel.load(str(folder / _TREES)),
            tuple(metadata["churn_features"]),
            metadata["churn_version"],
            metadata["churn_threshold"],
        )
        value_model = metadata["value_model"] and ValueModel.from_dict(
            metadata["value_model"]
        )
        return cls(
            churn_model,
            spark.read.parquet(str(folder / _ENCODING)),
            value_model,
            metadata["defaults"],
        )
