"""Per-group principal component analysis (PCA)."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stintwise.functions.numeric import dot_product
from stintwise.operators.joins import join_parameters
from stintwise.operators.points import Points
from stintwise.schemas import DOUBLE, schema
from stintwise.workspace import collect_small


def _principal_axes(
    covariance: np.ndarray, count: int
) -> tuple[list[list[float]], list[float | None]]:
    """Return the top unit eigenvectors and explained variance ratios from a covariance matrix's upper triangle."""
    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    variances, axes = np.maximum(variances[::-1], 0.0), eigenvectors.T[::-1][:count]
    # An eigenvector's sign is arbitrary, so make its largest-magnitude coefficient positive (the first, if tied).
    signed_axes = [
        axis * np.sign(axis[np.argmax(np.abs(axis) > np.abs(axis).max() - 1e-9)])
        for axis in axes
    ]
    variance_ratios = [
        float(variance / variances.sum()) if variances.any() else None
        for variance in variances[:count]
    ]
    return [axis.tolist() for axis in signed_axes], variance_ratios


def principal_components(points: Points, count: int = 2) -> DataFrame:
    """Project centred points onto their group's principal axes, as ``pc1``, ``pc2``, ..., ``pc1_share``, ...

    Spark computes each group's covariance matrix; only the eigendecomposition runs locally.
    """
    num_features = len(points.features)
    keys = list(points.keys)
    covariance_entries = F.array(
        *(
            F.covar_pop(a, b)
            for a, b in combinations_with_replacement(points.features, 2)
        )
    )
    models = []
    for *group, upper_triangle in collect_small(
        points.frame.groupBy(*keys).agg(covariance_entries)
    ):
        covariance = np.zeros((num_features, num_features))
        covariance[np.triu_indices(num_features)] = upper_triangle
        models.append((*group, *_principal_axes(covariance, count)))
    model_schema = schema(
        *points.frame.select(*keys).schema,
        axes=ArrayType(ArrayType(DOUBLE)),
        shares=ArrayType(DOUBLE),
    )
    point = F.array(*points.features)
    axes = F.col("axes")
    return join_parameters(points.frame, models, model_schema, keys).select(
        *keys,
        points.label,
        *(dot_product(point, axes[i]).alias(f"pc{i + 1}") for i in range(count)),
        *(F.col("shares")[i].alias(f"pc{i + 1}_share") for i in range(count)),
    )
