"""Spark ML stages for dictionary annotation that can be saved and applied to batch or streaming DataFrames."""

from contextvars import Context

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.text import concat_text, token_list
from spanmill.operators.matching import ENTITY_TYPE, PhraseMatcher


class _BaseStage(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class TextAssembler(_BaseStage, HasInputCols):
    """Concatenates the non-null input columns, separated by a single space."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), concat_text(*self.getInputCols())
        )


class Tokenizer(_BaseStage, HasInputCol):
    """Splits text into word and punctuation tokens."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), token_list(self.getInputCol()))


class DictionaryMatcher(_BaseStage, HasInputCol):
    """Outputs dictionary matches as an array of ``struct<begin, end, result, entity>``, with ``end`` inclusive."""

    caseSensitive = Param(
        Params._dummy(),
        "caseSensitive",
        "whether case must agree",
        TypeConverters.toBoolean,
    )
    entityValue = Param(
        Params._dummy(),
        "entityValue",
        "the entity type of every hit",
        TypeConverters.toString,
    )

    def __init__(self, lines: DataFrame | None = None, **params):
        super().__init__(**params)
        self._setDefault(caseSensitive=False, entityValue=ENTITY_TYPE)
        self.lines = lines
        self._matchers: dict[bool, PhraseMatcher] = {}

    def matcher(self) -> PhraseMatcher:
        """Return the matcher for the current parameters, building and caching it on first use."""
        case_sensitive = self.getOrDefault(self.caseSensitive)
        if case_sensitive not in self._matchers:
            # Build in an empty context so the scratch tables outlive any micro-batch that triggers the build.
            self._matchers[case_sensitive] = Context().run(
                PhraseMatcher.from_lines, self.lines, case_sensitive
            )
        return self._matchers[case_sensitive]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        entity_type = F.lit(self.getOrDefault(self.entityValue))
        annotations = F.transform(
            output_col,
            lambda match: F.struct(
                match["start_pos"].alias("begin"),
                (match["end_pos"] - 1).alias("end"),
                match["entity_text"].alias("result"),
                entity_type.alias("entity"),
            ),
        )
        return (
            self.matcher()
            .annotate(dataset, self.getInputCol(), output_col)
            .withColumn(output_col, annotations)
        )

    def write(self) -> DefaultParamsWriter:
        return _MatcherWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _MatcherReader(cls)


class _MatcherWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.lines.select("phrase").write.parquet(f"{path}/dictionary")


class _MatcherReader(DefaultParamsReader):
    def load(self, path: str) -> DictionaryMatcher:
        stage = super().load(path)
        stage.lines = self.sparkSession.read.schema("phrase string").parquet(
            f"{path}/dictionary"
        )
        return stage


def build_annotator(
    lines: DataFrame,
    input_cols: tuple[str, ...] = ("title", "abstract"),
    text_col: str = "raw_text",
    token_col: str = "tokens",
    output_col: str = "dictionary_entities",
    case_sensitive: bool = False,
    entity_value: str = ENTITY_TYPE,
) -> PipelineModel:
    """Build the assembler, tokenizer and matcher pipeline from a ``phrase`` table. No fitting is required."""
    matcher = DictionaryMatcher(
        lines,
        inputCol=text_col,
        outputCol=output_col,
        caseSensitive=case_sensitive,
        entityValue=entity_value,
    )
    assembler = TextAssembler(inputCols=list(input_cols), outputCol=text_col)
    return PipelineModel(
        [assembler, Tokenizer(inputCol=text_col, outputCol=token_col), matcher]
    )
