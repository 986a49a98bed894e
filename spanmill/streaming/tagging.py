"""Tag the live feed with a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.ml.tagger import TokenTagger
from spanmill.ml.training import ModelError
from spanmill.sources.storage import write_json_atomic, exists, read_json
from spanmill.streaming.archive import append_by_date_and_type
from spanmill.streaming.frames import parse_articles

_SCHEMA = (
    "frame_id bigint, start_pos int, end_pos int, pmid string, entity_text string, score double, "
    "processed_at timestamp, date_part string, entity_type string"
)


def start_model_tagging(
    frames: DataFrame, model_dir: str, path: str, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Append each article frame's predicted entities and scores to an archive partitioned by date and entity type.

    The checkpoint records the model version. Restarting with another one raises ``ModelError`` to avoid mixed output.
    """
    spark = frames.sparkSession
    tagger = TokenTagger.load(spark, model_dir)
    version_path = f"{checkpoint}/model-version.json"
    if not exists(spark, version_path):
        write_json_atomic(spark, version_path, tagger.version)
    elif read_json(spark, version_path) != tagger.version:
        raise ModelError(
            f"{checkpoint} belongs to another model than {model_dir}; start from a new checkpoint"
        )

    entities = F.inline(tagger.entities("raw_text")).alias(
        "entity_text", "entity_type", "score", "start_pos", "end_pos"
    )
    return append_by_date_and_type(
        parse_articles(frames).select("frame_id", "pmid", entities),
        path,
        checkpoint,
        live,
    )


def read_tagged(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_model_tagging`."""
    return spark.read.schema(_SCHEMA).parquet(path)
