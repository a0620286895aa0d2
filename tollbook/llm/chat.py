"""Format conversations for training, with built-in expressions only.

A turn becomes ``<|im_start|>role\\n...<|im_end|>\\n``. Its parts stand on lines of their own: a
text as it is, and an attachment as ``<|image|>``, ``<|audio|>`` or ``<|document|>``. No content can
forge a marker: ``<|`` in a text is written ``<\\|``, with one more backslash for each that stood
between the two already, and roles are percent-encoded.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tollbook.operators.ordering import with_position
from tollbook.skew import join_skewed, repartition_for_explode
from tollbook.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
PARTS_TYPE = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)
TURNS_PER_SEGMENT = 1024
SEGMENT_KEY = ["conv_id", "segment", "n_segments"]


def escape(text: Column) -> Column:
    """Break up every control string in a text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The exact reverse of ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def text_parts(text: Column) -> Column:
    """The ``parts`` of a turn that consists of one text."""
    return array(struct(lit("text"), text, *[lit(None)] * 5)).cast(PARTS_TYPE)


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a typed part into its ``kind``, ``rendered`` form, ``uri`` and ``n_tokens``.

    ``n_tokens`` is what the model expands a placeholder into; at least 1, also if the size is
    unknown. A part of null or unknown type is a document if it has a ``uri``, and else a text.
    Override a ``visit_`` method to follow another model's rules.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type."""
        kind = part["type"]
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(
                (kind == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """The escaped text; null is empty."""
        return _make_flat_part(
            "text", escape(coalesce(part["text"], lit(""))), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        """One token per square patch."""
        across, down = (
            ceil(greatest(part[side], lit(0)) / self.patch_pixels)
            for side in ("width", "height")
        )
        return make_placeholder("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        """Tokens by duration."""
        seconds = part["seconds"].try_cast("decimal(15, 6)")
        return make_placeholder("audio", part, ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Tokens by page."""
        return make_placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )


def make_placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
    """What a ``visit_`` method returns for an attachment."""
    return _make_flat_part(
        kind, lit(f"<|{kind}|>"), part["uri"], greatest(n_tokens, lit(1))
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    loss_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``) as one row per segment.

    A segment holds at most ``turns_per_segment`` turns, however they are numbered. An ordinary
    conversation is thus one row, and an endless one is spread over tasks as ``n_segments`` rows,
    which add up to the whole in the order of ``segment``. Positions count code points of
    ``formatted``, from 0.

    - ``loss_spans`` (``start``, ``length``): the text parts of ``loss_role``, and nothing else.
    - ``attachments`` (``start``, ``kind``, ``uri``, ``n_tokens``), in the placeholders' order,
      and their total ``attachment_tokens``.

    Every row is a turn, repeated or not. Ties in ``turn`` go by role and then by content, and null
    turns come last. A null role is empty, null ``parts`` are no parts, and the rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and no rows give no rows.
    """
    rendered = _with_headers(
        _segment_turns(turns, visitor or PartVisitor(), turns_per_segment)
    )
    in_order = Window.partitionBy(*SEGMENT_KEY).orderBy(*_turn_order())
    before = F.sum("n_chars").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = rendered.withColumn("start", coalesce(before, lit(0)))
    placed = placed.withColumn("places", _places()).select(
        *SEGMENT_KEY,
        struct(
            "start",
            concat("header", _render_body(), lit(TURN_END)).alias("text"),
            _loss_spans(col("role") == loss_role).alias("loss_spans"),
            _attachments().alias("attachments"),
        ).alias("turn"),
    )
    gathered = sort_array(collect_list("turn")).alias("turns")
    segments = placed.groupBy(*SEGMENT_KEY).agg(gathered)
    return segments.selectExpr(
        *SEGMENT_KEY,
        "array_join(turns.text, '') AS formatted",
        "flatten(turns.loss_spans) AS loss_spans",
        "flatten(turns.attachments) AS attachments",
        "aggregate(flatten(turns.attachments).n_tokens, 0L, (a, b) -> a + b) AS attachment_tokens",
    )


def parse_turns() -> Column:
    """The (``role``, ``text``) of each turn in the column ``formatted``, unescaped."""
    roles, texts = (
        regexp_extract_all("formatted", lit(TURN_PATTERN), n) for n in (1, 2)
    )

    def restored(role: Column, text: Column) -> Column:
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return zip_with(roles, texts, restored)


def extract_loss_texts() -> Column:
    """What the column ``formatted`` holds under each of the ``loss_spans``, unescaped."""
    formatted = col("formatted")
    return transform(
        "loss_spans",
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )


def _make_flat_part(
    kind: str, rendered: Column, uri: Column, n_tokens: Column
) -> Column:
    return struct(
        rendered.alias("rendered"),
        lit(kind).alias("kind"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "parts"]


def _segment_turns(turns: DataFrame, visitor: PartVisitor, size: int) -> DataFrame:
    """The visited turns, partitioned by ``SEGMENT_KEY``. Only long conversations need ranking."""
    visited = turns.select(
        # Inside a struct, a null id joins like any other.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        transform(coalesce("parts", array()), visitor.visit).alias("parts"),
    )
    lengths = visited.groupBy("conversation").agg(
        ceil(count("*") / size).alias("n_segments")
    )
    long_ones = materialize(lengths.filter("n_segments > 1"))
    whole = join_skewed(visited, long_ones, ["conversation"], "left_anti").selectExpr(
        "*", "0L AS segment", "1L AS n_segments", "1L AS n_copies"
    )
    cut = _split_by_rank(join_skewed(visited, long_ones, ["conversation"]), size)
    dealt = repartition_for_explode(
        whole.unionByName(cut).select("conversation.conv_id", "*"), SEGMENT_KEY
    )
    copies = explode(sequence(lit(1), "n_copies"))
    return dealt.select(*SEGMENT_KEY, "turn", "role", "parts", copies)


def _split_by_rank(turns: DataFrame, size: int) -> DataFrame:
    """Each distinct turn once per ``segment`` that it reaches into, with its ``n_copies`` there.

    Copies are ranked as one weighted row, as no range partitioning could part them.
    """
    distinct = turns.groupBy(*turns.columns).count()
    ranked = with_position(distinct, _turn_order(), ["conversation"], {"past": "count"})
    reached = f"explode(sequence((past - count) DIV {size}, (past - 1) DIV {size}))"
    inside = f"least(past, (segment + 1) * {size}) - greatest(past - count, segment * {size})"
    return ranked.withColumn("segment", expr(reached)).selectExpr(
        *turns.columns, "segment", f"{inside} AS n_copies"
    )


def _with_headers(turns: DataFrame) -> DataFrame:
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    n_chars = F.length("header") + F.length(_render_body()) + len(TURN_END)
    return turns.withColumn("header", header).withColumn("n_chars", n_chars)


def _render_body() -> Column:
    return array_join("parts.rendered", "\n")


def _places() -> Column:
    """A turn's parts, each with its ``start`` in the segment and its ``length``."""
    lengths = transform("parts.rendered", lambda text: F.length(text).cast("long"))
    starts = aggregate(
        lengths,
        array(col("start") + F.length("header")),
        lambda so_far, length: array_append(
            so_far, element_at(so_far, -1) + length + 1
        ),
    )

    def placed(part: Column, start: Column) -> Column:
        length = F.length(part["rendered"]).cast("long")
        return (
            part.withField("start", start)
            .withField("length", length)
            .dropFields("rendered")
        )

    return zip_with("parts", F.slice(starts, 1, F.size("parts")), placed)


def _loss_spans(is_learned: Column) -> Column:
    return _select_part_fields(
        lambda part: is_learned & (part["kind"] == "text"), "start", "length"
    )


def _attachments() -> Column:
    return _select_part_fields(
        lambda part: part["kind"] != "text", "start", "kind", "uri", "n_tokens"
    )


def _select_part_fields(chosen: Callable[[Column], Column], *names: str) -> Column:
    places = F.filter("places", chosen)
    return transform(
        places, lambda part: struct(*(part[name].alias(name) for name in names))
    )
