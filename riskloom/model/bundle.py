"""Model bundles: trees, scaler and feature order, versioned together."""

import re
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.sources.files import SharedPath
from riskloom.sources.inputs import read_input

_BUNDLE_SUFFIX = ".bundle.json"


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or conflicts with a stored version."""


class Node(NamedTuple):
    """A split or leaf node. A row goes left if its scaled ``feature`` is below ``threshold``.

    ``cover`` is the total weight of the training rows that reached the node.
    """

    tree: int
    node: int
    feature: str | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    cover: float


@dataclass(frozen=True)
class ModelBundle:
    """A versioned tree ensemble with its feature scaling parameters.

    A row's log-odds of fraud are ``base_margin`` plus its leaf value from each tree. Trees are
    rooted at node 0 and split on features standardized as (value - mean) / scale.
    """

    version: str
    model_type: str
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    base_margin: float
    nodes: tuple[Node, ...]

    def __post_init__(self) -> None:
        if not len(self.features) == len(self.means) == len(self.scales):
            raise ModelError(
                f"model {self.version} needs one mean and one scale per feature"
            )
        unknown_features = {node.feature for node in self.nodes} - {
            None,
            *self.features,
        }
        if unknown_features:
            raise ModelError(
                f"model {self.version} splits on unlisted features {sorted(unknown_features)}"
            )

    @classmethod
    def from_record(cls, record: dict) -> "ModelBundle":
        """Build a bundle from a dict keyed by field name."""
        missing_fields = [
            field.name for field in fields(cls) if record.get(field.name) is None
        ]
        if missing_fields:
            raise ModelError(
                f"model {record.get('version')} lacks its {', '.join(missing_fields)}"
            )
        return cls(
            version=record["version"],
            model_type=record["model_type"],
            features=tuple(record["features"]),
            means=tuple(record["means"]),
            scales=tuple(record["scales"]),
            base_margin=record["base_margin"],
            nodes=tuple(Node(*node) for node in record["nodes"]),
        )


def collect_bundles(bundles_df: DataFrame) -> list[ModelBundle]:
    """Collect bundles to the driver, sorted by version. Their size is independent of the data."""
    rows = bundles_df.withColumnRenamed("model_version", "version").collect()
    return sorted(
        (ModelBundle.from_record(row.asDict()) for row in rows), key=lambda m: m.version
    )


def _file_name(version: str) -> str:
    return (
        re.sub(r"[^A-Za-z0-9.-]", lambda match: f"+{ord(match[0]):x}+", version)
        + _BUNDLE_SUFFIX
    )


def is_saved(spark: SparkSession, registry: str, version: str) -> bool:
    """Return whether this version exists in the registry directory."""
    return (SharedPath(spark, registry) / _file_name(version)).exists()


def save_model(spark: SparkSession, registry: str, model: ModelBundle) -> None:
    """Write a model to the registry directory as one JSON file. Saved versions are immutable."""
    if not is_saved(spark, registry, model.version):
        SharedPath(spark, registry).write_json(_file_name(model.version), vars(model))
    elif load_model(spark, registry, model.version) != model:
        raise ModelError(
            f"{registry} already holds another model as version {model.version}"
        )


def load_model(spark: SparkSession, location: str, version: str) -> ModelBundle:
    """Load a model version from a registry directory or a Parquet table of bundles."""
    model_dir = SharedPath(spark, location)
    bundle_files = model_dir.names(f"*{_BUNDLE_SUFFIX}")
    if _file_name(version) in bundle_files:
        return ModelBundle.from_record(model_dir.read_json(_file_name(version)))
    if model_dir.exists() and not bundle_files:
        bundles_df = read_input(spark, "model_bundles", location)
        if matches := collect_bundles(
            bundles_df.filter(col("model_version") == version)
        ):
            return matches[0]
    raise ModelError(f"{location} holds no model of version {version}")
