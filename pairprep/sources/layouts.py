"""Input schemas: the required and optional columns for each kind of input."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.operators.positions import with_position


class InputError(ValueError):
    """An input cannot be read without losing or corrupting data."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""


def _types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(",") if column)


@dataclass(frozen=True)
class Layout:
    """A schema declared as DDL (``"name type, ..."``). Undeclared columns are passed through.

    If the input has none of the ``ids`` columns, the first is generated as a surrogate key and
    materialized to keep it stable. With ``ids_by_content``, the ids are also independent of how
    rows are distributed across files, at the cost of a sort.
    """

    name: str
    required: str
    optional: str = ""
    ids: tuple[str, ...] = ()
    ids_by_content: bool = False

    @property
    def types(self) -> dict[str, str]:
        return (
            _types(self.required)
            | _types(self.optional)
            | dict.fromkeys(self.ids, "bigint")
        )

    def check(self, columns: Iterable[str]) -> None:
        """Raise ``MissingColumnsError`` if any required column is missing from ``columns``."""
        found = list(columns)
        if missing := [
            column for column in _types(self.required) if column not in found
        ]:
            raise MissingColumnsError(
                f"Missing columns in {self.name}: {missing}; found {found}"
            )

    @storage.releases_scratch
    def _numbered(self, df: DataFrame) -> DataFrame:
        id_col = self.ids[0]
        staged = storage.materialize(
            df.withColumn(id_col, F.monotonically_increasing_id()), "rows"
        )
        if not self.ids_by_content:
            return staged
        content_hash = F.xxhash64(*_types(self.required)).alias("content")
        packed = staged.select(
            content_hash, id_col, F.struct("*").dropFields(id_col).alias("row")
        )
        numbered = with_position(packed, ["content", id_col])
        return numbered.select("row.*", F.col("position").alias(id_col))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns, generate ids if needed, and cast declared columns by name."""
        self.check(df.columns)
        if self.ids and not set(self.ids) & set(df.columns):
            df = self._numbered(df)
        casts = {
            column: F.col(column).cast(self.types[column])
            for column, dtype in df.dtypes
            if self.types.get(column, dtype) != dtype
        }
        return df.withColumns(casts) if casts else df


FEATURE_ARRAYS = ("input_ids", "attention_mask", "labels")
HIT_POSITION = ("keyword_pos", "hit_pos")

# The columns that may identify a corpus row, depending on its source.
CORPUS_KEY = ("origin", "row_id", "file_id", *HIT_POSITION)

# Job input schemas.
PAIRS = Layout("existing pairs", "input string, output string", ids=("pair_id",))
ARTICLES = Layout(
    "articles",
    "title string, link string, snippet string, content string",
    optional="keyword_pos int, hit_pos int",
    ids=("article_id", "file_id"),
)
CORPUS = Layout(
    "the corpus",
    "input string, output string",
    optional="file_id bigint, keyword_pos int, hit_pos int",
    ids=("row_id",),
)
FEATURES = Layout(
    "token features",
    "input_ids array<int>, attention_mask array<int>, labels array<int>",
)
PROMPTS = Layout("prompts", "input string", ids=("example_id",))
EVAL_PAIRS = Layout(
    "evaluation pairs",
    "input string, output string",
    ids=("example_id",),
    ids_by_content=True,
)

# Stored table and log schemas.
FILE_BODIES = Layout("file bodies", "file_id bigint, file_name string, body string")
SEARCH_REPLIES = Layout(
    "search replies",
    "reply_id bigint, keyword string, fetched_at timestamp, http_status int, body string",
)
PAGE_FETCHES = Layout(
    "page fetches",
    "fetch_id bigint, url string, fetched_at timestamp, html string, error string",
)
CRAWL = Layout("crawled pages", "page_id bigint, url string, html string")
DOCUMENTS = Layout("documents", "doc_id bigint, text string")
STORED_ARTICLES = Layout(
    "stored articles", f"article_id bigint, {ARTICLES.required}, collected_at timestamp"
)
STORED_PAIRS = Layout(
    "stored pairs", f"pair_id bigint, {PAIRS.required}, link string, topic string"
)
STORED_FEATURES = Layout(
    "stored token features", f"feature_id bigint, {FEATURES.required}"
)
STORED_EVAL_PAIRS = Layout(
    "stored evaluation pairs", f"example_id bigint, {EVAL_PAIRS.required}, topic string"
)
CHECKPOINTS = Layout(
    "checkpoints",
    "checkpoint_id bigint, run_name string, epoch int, token_logits array<float>",
)
NETWORK_WEIGHTS = Layout(
    "network weights",
    "weight_id bigint, model string, token_id int, input_vector array<float>, "
    "last_vector array<float>, prior_vector array<float>, output_vector array<float>, bias float",
)
PREDICTIONS = Layout(
    "predictions",
    "prediction_id bigint, example_id bigint, model string, predicted_at timestamp, "
    "prediction string",
)
PROMPT_REQUESTS = Layout(
    "prompt requests", "request_id bigint, received_at timestamp, input_text string"
)
