"""Incremental jobs: mentions as notes arrive, and labels / features kept current.

Arrivals are files landing in a folder (one folder per source), read with
Structured Streaming file sources; the checkpoint folder records which files
each micro-batch consumed, so a restart resumes after the last committed batch.

* :func:`start_mentions_stream` is stateless per note: validation and
  extraction, appended to a Parquet sink whose own commit log makes the append
  exactly-once.
* :func:`start_labels_upsert`, :func:`start_features_upsert` and
  :func:`start_episodes_upsert` merge changes into a stored table partitioned by a hash bucket of ``patient_id``. Each
  micro-batch (a) appends its validated notes, events and new mentions to
  state tables under a folder named by the batch id, (b) recomputes the rows of
  the patients it touched from the state, and (c) overwrites exactly their
  buckets of the stored table (dynamic partition overwrite), copying the stored
  rows of the buckets' other patients. Re-running a batch after a failure gives
  the same content, and patients whose stored rows an interrupted write has taken
  are recomputed too, so stops and restarts change nothing.

The stored tables equal the batch jobs over the whole input, because the rows of
every patient come from the batch operators over all that arrived for them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators import episodes
from aewatch.operators import features as feat
from aewatch.operators import labels as lab
from aewatch.operators import text
from aewatch.session import ensure_checkpoint_dir, ensure_utc
from aewatch.sources import loaders

NOTES_RAW_SCHEMA = ("note_id string, patient_id string, timestamp string, note_text string, "
                    "entered_at timestamp")
EVENTS_RAW_SCHEMA = ("patient_id string, ae_timestamp string, ae_grade string, "
                     "recorded_at timestamp")
BUCKET = "bucket"


def patient_bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col("patient_id")), F.lit(n_buckets)).cast("int")


def _file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None):
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- mentions ---------------------------------------------------------------

def start_mentions_stream(spark: SparkSession, notes_landing: str, sink: str, checkpoint: str,
                          cfg: AEConfig = DEFAULT_CONFIG, files_per_batch: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Validate and extract arriving notes; append mentions to the Parquet ``sink``."""
    ensure_utc(spark)
    notes = loaders.load_notes(_file_stream(spark, notes_landing, NOTES_RAW_SCHEMA,
                                            files_per_batch))
    mentions = text.extract_mentions(notes, cfg)
    writer = (mentions.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, available_now)


# --- upserts ----------------------------------------------------------------

def _arrivals(spark: SparkSession, notes_landing: str, events_landing: str | None,
              files_per_batch: int | None) -> DataFrame:
    """Notes and events as one stream of tagged rows; notes alone without a folder of events."""
    notes = _file_stream(spark, notes_landing, NOTES_RAW_SCHEMA, files_per_batch)
    if events_landing is None:
        missing = [c.split(" ") for c in EVENTS_RAW_SCHEMA.split(", ") if c.split(" ")[0] not in notes.columns]
        return notes.select("*", F.lit("note").alias("kind"), *[F.lit(None).cast(t).alias(c) for c, t in missing])
    events = _file_stream(spark, events_landing, EVENTS_RAW_SCHEMA, files_per_batch)
    return (notes.withColumn("kind", F.lit("note"))
            .unionByName(events.withColumn("kind", F.lit("event")), allowMissingColumns=True))


class _Merger:
    """foreachBatch body shared by the label and feature upserts."""

    def __init__(self, table: str, state: str, n_buckets: int, cfg: AEConfig,
                 patients_dir: str | None):
        self.table, self.state, self.n_buckets, self.cfg = table, state.rstrip("/"), n_buckets, cfg
        self.patients_dir = patients_dir

    def _append_state(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn(BUCKET, patient_bucket(self.n_buckets)).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(f"{self.state}/{name}/batch_id={batch_id}"))

    def _state(self, spark: SparkSession, name: str, schema: str, buckets: list[int]) -> DataFrame:
        path = f"{self.state}/{name}"
        try:
            df = spark.read.option("basePath", path).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return spark.createDataFrame([], schema + f", {BUCKET} int")
            raise
        return df.where(F.col(BUCKET).isin(buckets)).drop("batch_id")

    def _stored(self, spark: SparkSession, buckets: list[int]) -> DataFrame | None:
        """The stored rows of some buckets; None before the first write."""
        try:
            return spark.read.parquet(self.table).where(F.col(BUCKET).isin(buckets))
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        ensure_checkpoint_dir(spark)
        batch = batch.persist()
        try:
            raw_notes = batch.where(F.col("kind") == "note").select(
                *[c.split(" ")[0] for c in NOTES_RAW_SCHEMA.split(", ")])
            raw_events = batch.where(F.col("kind") == "event").select(
                *[c.split(" ")[0] for c in EVENTS_RAW_SCHEMA.split(", ")])
            notes = loaders.load_notes(raw_notes)
            events = loaders.load_ae_events(raw_events)
            self._append_state(notes, "notes", batch_id)
            self._append_state(events, "events", batch_id)
            self.extra_state(notes, batch_id)
            touched = notes.select("patient_id").unionByName(events.select("patient_id")).distinct().checkpoint()
            buckets = sorted(r[0] for r in touched.select(patient_bucket(self.n_buckets)).distinct().collect())
        finally:
            batch.unpersist()
        if not buckets:
            return
        all_notes = self._state(spark, "notes", loaders.NOTES_SCHEMA, buckets).drop(BUCKET)
        all_events = self._state(spark, "events", loaders.EVENTS_SCHEMA, buckets).drop(BUCKET)
        stored = self._stored(spark, buckets)
        if stored is None:
            rows = self.recompute(spark, all_notes, all_events, buckets)
        else:
            # Patients whose stored rows an interrupted write has taken are made again as well.
            lost = all_notes.select("patient_id").distinct().join(stored, "patient_id", "left_anti")
            again = touched.unionByName(lost).distinct()
            new = self.recompute(spark, all_notes.join(again, "patient_id", "left_semi"),
                                 all_events.join(again, "patient_id", "left_semi"), buckets)
            rows = new.unionByName(stored.join(again, "patient_id", "left_anti").select(new.columns))
        (rows.withColumn(BUCKET, patient_bucket(self.n_buckets)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.table))

    def extra_state(self, notes: DataFrame, batch_id: int) -> None:
        pass

    def recompute(self, spark, notes, events, buckets) -> DataFrame:
        return lab.outcome_labels(notes, events, self.cfg)


class _FeatureMerger(_Merger):
    def extra_state(self, notes: DataFrame, batch_id: int) -> None:
        self._append_state(text.extract_mentions(notes, self.cfg), "mentions", batch_id)

    def mentions(self, spark, notes, buckets) -> DataFrame:
        return self._state(spark, "mentions", text.MENTIONS_SCHEMA, buckets).drop(BUCKET).join(
            notes.select("patient_id").distinct(), "patient_id", "left_semi")

    def recompute(self, spark, notes, events, buckets) -> DataFrame:
        mentions = self.mentions(spark, notes, buckets)
        patients = loaders.load_patients(
            spark.read.parquet(self.patients_dir.rstrip("/")))
        labelled = lab.outcome_labels(notes, events, self.cfg)
        return feat.feature_matrix(labelled, mentions, patients, self.cfg)


class _EpisodeMerger(_FeatureMerger):
    """Episodes need the whole mention history of a patient: a late note can join two of them."""

    def __init__(self, *args, gap_days: int):
        super().__init__(*args)
        self.gap_days = gap_days

    def recompute(self, spark, notes, events, buckets) -> DataFrame:
        return episodes.ae_episodes(self.mentions(spark, notes, buckets), self.gap_days)


def _start_upsert(merger: _Merger, spark: SparkSession, notes_landing: str,
                  events_landing: str | None, checkpoint: str, files_per_batch: int | None,
                  available_now: bool) -> StreamingQuery:
    ensure_utc(spark)
    writer = (_arrivals(spark, notes_landing, events_landing, files_per_batch).writeStream
              .foreachBatch(merger).option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def start_labels_upsert(spark: SparkSession, notes_landing: str, events_landing: str,
                        table: str, state: str, checkpoint: str, n_buckets: int = 64,
                        cfg: AEConfig = DEFAULT_CONFIG, files_per_batch: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the labelled-notes ``table`` current as notes and events arrive."""
    merger = _Merger(table, state, n_buckets, cfg, None)
    return _start_upsert(merger, spark, notes_landing, events_landing, checkpoint,
                         files_per_batch, available_now)


def start_features_upsert(spark: SparkSession, notes_landing: str, events_landing: str,
                          patients_path: str, table: str, state: str, checkpoint: str,
                          n_buckets: int = 64, cfg: AEConfig = DEFAULT_CONFIG,
                          files_per_batch: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the feature ``table`` current as notes and events arrive."""
    merger = _FeatureMerger(table, state, n_buckets, cfg, patients_path)
    return _start_upsert(merger, spark, notes_landing, events_landing, checkpoint,
                         files_per_batch, available_now)


def start_episodes_upsert(spark: SparkSession, notes_landing: str, table: str, state: str,
                          checkpoint: str, n_buckets: int = 64, gap_days: int = episodes.GAP_DAYS,
                          cfg: AEConfig = DEFAULT_CONFIG, files_per_batch: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the adverse-event episode ``table`` current as notes arrive."""
    merger = _EpisodeMerger(table, state, n_buckets, cfg, None, gap_days=gap_days)
    return _start_upsert(merger, spark, notes_landing, None, checkpoint, files_per_batch, available_now)


def read_stored(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The stored table without its bucket column."""
    return spark.read.parquet(table).select(*columns)

