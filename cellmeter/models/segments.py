"""Segments of phones with a similar mix of site categories, found by k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter import storage
from cellmeter.functions.flows import all_not_null
from cellmeter.operators.ranking import running_sums
from cellmeter.session import cached

SEGMENTS = 6
MIN_RECORDS = 10
SEEDS = (1, 2, 3)
# K-means ends when its centres stand still, and not after some number of steps.
MAX_ITERATIONS = 2**31 - 1


def compute_category_shares(
    records: DataFrame, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Return each category's `share` of the categorised records of every phone that has enough of them."""
    counts = (
        records.filter(all_not_null("phone") & (F.col("category") != ""))
        .groupBy("phone", "category")
        .count()
    )
    phones = counts.groupBy("phone").agg(F.sum("count").alias("record_count"))
    return counts.join(
        phones.filter(F.col("record_count") >= min_records), "phone"
    ).select(
        "phone",
        "record_count",
        "category",
        (F.col("count") / F.col("record_count")).alias("share"),
    )


def _build_feature_vectors(mixes: DataFrame) -> DataFrame:
    """Turn each phone's mix into `features`, a sparse vector with an axis for every category."""
    axes = storage.materialize(
        running_sums(
            mixes.select("category").distinct(), [], ["category"], axis=F.lit(1)
        )
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("axis") - 1).alias("index"), "share"))
    )
    points = (
        mixes.join(axes, "category")
        .groupBy("phone", "axis_overall")
        .agg(entries.alias("entries"))
    )
    # SQL has no constructor for sparse vectors, but can read their stored form, in which they have type 0.
    stored = F.expr(
        "struct(0 AS type, axis_overall AS size, entries.index AS indices, entries.share AS values)"
    )
    parsed = F.from_json(
        F.to_json(F.struct(stored.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return points.select("phone", parsed.vector.alias("features"))


def _fit_best_kmeans(vectors: DataFrame, segments: int) -> KMeansModel:
    """Run k-means from several starts side by side, since a single one can stall in a poor optimum."""

    def run(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="segment"
        ).fit(vectors)

    with ThreadPoolExecutor(len(SEEDS)) as pool:
        runs = [
            pool.submit(inheritable_thread_target(vectors.sparkSession)(run), seed)
            for seed in SEEDS
        ]
        return min(
            (future.result() for future in runs),
            key=lambda model: model.summary.trainingCost,
        )


def _cluster(mixes: DataFrame, segments: int) -> DataFrame:
    """Give each phone its `segment`."""
    if mixes.isEmpty():
        return mixes.select("phone", F.lit(0).alias("segment"))
    with cached(_build_feature_vectors(mixes)) as vectors:
        return storage.materialize(
            _fit_best_kmeans(vectors, segments)
            .transform(vectors)
            .select("phone", "segment")
        )


def _compute_centroids(mixes: DataFrame, members: DataFrame) -> DataFrame:
    """Return each segment's mean `share` of every category."""
    return (
        mixes.join(members, "phone")
        .groupBy("segment", "category")
        .agg(F.sum("share").alias("share"))
        .join(members.groupBy("segment").count(), "segment")
        .select("segment", "category", (F.col("share") / F.col("count")).alias("share"))
    )


def _with_distances(mixes: DataFrame, centres: DataFrame) -> DataFrame:
    """Give each phone `distances`, a map from segment to the distance of its mix from that centre."""
    lengths = dict(
        centres.groupBy("segment").agg(F.sum(F.col("share") ** 2)).collect()
    ) or {0: 0.0}
    by_category = centres.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("segment", "share"))).alias("centre")
    )
    distances = []
    for segment, squared_length in lengths.items():
        # Summing only over the phone's own categories keeps the mixes sparse.
        own = F.sum(
            F.col("share")
            * (F.col("share") - 2 * F.zeroifnull(F.col("centre")[segment]))
        )
        distances += [
            F.lit(segment),
            F.sqrt(F.greatest(own + squared_length, F.lit(0.0))),
        ]
    phones = mixes.join(by_category, "category", "left").groupBy(
        "phone", "record_count"
    )
    return phones.agg(F.create_map(*distances).alias("distances"))


def _assigned_centroid_distance() -> Column:
    return F.col("distances")[F.col("segment")]


def _nearest_centroid() -> Column:
    """The least of a phone's `distances`, as `distance` and `segment`."""
    distances = F.map_values("distances").alias("distance")
    segments = F.map_keys("distances").alias("segment")
    return F.array_min(F.arrays_zip(distances, segments))


def segment_phones(
    records: DataFrame, centres_path: str, segments: int = SEGMENTS
) -> DataFrame:
    """Cluster the phones, store each segment's mean mix, and give each phone its distance from it."""
    mixes = storage.materialize(compute_category_shares(records))
    members = _cluster(mixes, segments)
    centres = storage.publish_table(_compute_centroids(mixes, members), centres_path)
    measured = _with_distances(mixes, centres).join(members, "phone")
    return measured.select(
        "phone",
        "record_count",
        "segment",
        _assigned_centroid_distance().alias("centre_distance"),
    )


def assign_phones(records: DataFrame, centres_path: str) -> DataFrame:
    """Put the phones of any records in the stored segment whose centre is nearest."""
    measured = _with_distances(
        compute_category_shares(records),
        records.sparkSession.read.parquet(centres_path),
    )
    return measured.select(
        "phone",
        "record_count",
        _nearest_centroid()["segment"].alias("segment"),
        _nearest_centroid()["distance"].alias("centre_distance"),
    )
