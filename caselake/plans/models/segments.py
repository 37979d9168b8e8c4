"""Client segmentation by service mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if

from caselake.functions.values import allowed_value_position
from caselake.operators.joins import count_by, lookup_join
from caselake.operators.ranking import top_k
from caselake.schema import SERVICE_TYPES
from caselake.sources.staging import materialize
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, Source, Tables, open_tables


def segment_clients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    segments: int = 5,
    restarts: int = 3,
) -> DataFrame:
    """Cluster clients with k-means on the share of their events in each service type.

    K-means can converge to a poor local optimum, so the best of ``restarts`` runs is kept. Segment
    sizes and mean shares are published as ``segment_profiles``, alongside ``client_segments``.
    """
    profiles = materialize(build_service_profiles(open_tables(spark, source)))
    assignments = _assign_segments(profiles, segments, restarts)
    mean_shares = [
        avg(col("shares")[index]).alias(name.lower().replace(" ", "_"))
        for index, name in enumerate(SERVICE_TYPES)
    ]
    store = open_store(spark, target)
    with store.publish() as transaction:
        transaction.replace(
            "client_segments", assignments.select("client_id", "n_events", "segment")
        )
        segment_profiles = assignments.groupBy("segment").agg(
            count("*").alias("n_clients"), *mean_shares
        )
        transaction.replace("segment_profiles", segment_profiles)
    return store["client_segments"]


def build_service_profiles(tables: Tables) -> DataFrame:
    """Return each client's ``n_events`` of valid types, and ``shares`` in ``SERVICE_TYPES`` order."""
    type_position = allowed_value_position(col("service_type"), SERVICE_TYPES).alias(
        "kind"
    )
    events = tables["service_events"].select("service_id", type_position).dropna()
    attendance = tables["client_services"].select("client_id", "service_id")
    shares = [
        count_if(col("kind") == i + 1) / count("*") for i in range(len(SERVICE_TYPES))
    ]
    return (
        lookup_join(attendance.distinct(), events, "service_id", profile=attendance)
        .groupBy("client_id")
        .agg(count("*").alias("n_events"), array(*shares).alias("shares"))
        .join(tables["client_records"].select("client_id"), "client_id")
    )


def _assign_segments(profiles: DataFrame, segments: int, restarts: int) -> DataFrame:
    """Assign segments, fitting on count-weighted distinct profiles since most are duplicates."""
    distinct_profiles = materialize(count_by(profiles, "shares", "clients"))
    if distinct_profiles.count() <= segments:
        ranked_profiles = top_k(distinct_profiles, ["shares"], segments, "place")
        return profiles.join(ranked_profiles, "shares").withColumn(
            "segment", col("place") - 1
        )
    features = array_to_vector("shares")
    train_df = distinct_profiles.withColumn("features", features)
    kmeans = KMeans(k=segments, weightCol="clients", maxIter=40, tol=2e-3, solver="row")
    models = [kmeans.setSeed(seed).fit(train_df) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("segment").transform(
        profiles.withColumn("features", features)
    )
