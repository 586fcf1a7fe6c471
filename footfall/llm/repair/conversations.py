"""Detect faults in conversations, repair them, and audit the repairs.

A conversation of typical length is shuffled once and repaired as a single unit. A longer one is
split into pages of about sqrt(n) turns, which form the blocks of the dynamic programming algorithm
and are processed in parallel. Only a small summary of each page is collected into a single task.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from footfall.llm.batches import limit_arrow_batch_size, sanitize_text
from footfall.llm.repair import edits
from footfall.operators.groups import OrderedGroups, ordered_list
from footfall.plans.checkpoints import checkpoint

PAGE_TURNS = 1000
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_PAGE_KEYS = ["conversation", "page"]
_INT64_LIST_TYPE = pa.list_(pa.int64())
_EDITS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "place": pa.int32(), "new_role": pa.string()})
)
_AUDIT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNTS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)
_EMPTY_AUDIT = dict.fromkeys(_COUNTS, 0) | {
    "audit": "",
    "repaired_sha256": hashlib.sha256().hexdigest(),
}


def repair_conversations(turns: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Return the ``steps`` that make each conversation well formed, per ``conv_id`` and ``page``.

    A well-formed conversation is an optional system turn followed by user/assistant pairs; roles
    are matched on their first letter. Each step holds its ``edit`` code (the initial of Keep,
    Rerole, Delete or Insert), the source row's ``turn``, ``old_role``, ``text`` and first
    ``fault``, and the repaired ``role``. Blank rows and rows that duplicate an earlier role and
    text are deleted; rows without sentence-ending punctuation are flagged as truncated. The edits
    minimize total cost under ``edits.COSTS``, with ties broken lexicographically. ``gaps`` counts
    missing turn numbers, and ``illegal`` counts invalid role transitions. A conversation with at
    most ``page_turns`` rows occupies a single page and has ``is_whole`` set.

    Rows are ordered by ``turn`` (nulls first), then by role and text. A null role or text is
    treated as empty, and texts are compared in full regardless of length. Rows with a null
    ``conv_id`` form one conversation, and a repeated row counts as a duplicate. Other columns are
    ignored, and empty input returns no rows.
    """
    df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.col("turn").cast("long"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    long_convs = checkpoint(
        df.groupBy("conversation").count().where(F.col("count") > page_turns)
    )
    n_long_rows = long_convs.agg(F.sum("count")).first()[0]
    if not n_long_rows:
        return _build_repair_steps(_edit_whole_conversations(df))
    unpaged = _edit_whole_conversations(
        df.join(long_convs, "conversation", "left_anti")
    )
    paged = _edit_by_page(
        checkpoint(df.join(long_convs, "conversation")), n_long_rows, page_turns
    )
    return _build_repair_steps(unpaged).unionByName(_build_repair_steps(paged))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired rows with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are renumbered from 0 and increase within a conversation, with gaps only between pages.
    """
    retained_steps = F.filter("steps", lambda step: step["edit"] != "D")
    return repairs.select("conv_id", "page", F.posexplode(retained_steps)).selectExpr(
        "conv_id", "shiftleft(page, 32) + pos AS turn", "col.role", "col.text"
    )


def audit_repairs(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation with its fault counts, the ``cost`` and ``audit`` string of
    its edits, and the ``repaired_sha256`` of its remaining ``role:text`` lines.

    A ``conv_id`` in ``expected`` that has no rows gets zero counts, no edits and the hash of the
    empty string. Single-page conversations are hashed in their current partition to avoid
    shuffling the text again. Longer ones must be hashed in page order, but their pages are
    streamed one at a time.
    """
    steps = F.col("steps")
    retained = F.filter(steps, lambda step: step["edit"] != "D")

    def count_steps(step_array: Column, field: str, value: str) -> Column:
        return F.size(F.filter(step_array, lambda step: step[field] == value))

    cost = sum(
        weight * count_steps(steps, "edit", code)
        for code, weight in edits.COSTS.items()
    )
    lines = F.transform(
        retained, lambda step: F.concat_ws(":", step["role"], step["text"])
    )
    pages = repairs.select(
        *repairs.drop("steps").columns,
        *(count_steps(steps, "fault", fault).alias(fault) for fault in FAULTS),
        (
            cost + edits.TRUNCATION_COST * count_steps(retained, "fault", "truncated")
        ).alias("cost"),
        F.array_join("steps.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    )
    unpaged_audits = pages.where("is_whole").withColumn(
        "repaired_sha256", F.sha2("lines", 256)
    )
    limit_arrow_batch_size()
    partitioned = pages.where("NOT is_whole").repartition("conv_id")
    paged_audits = partitioned.sortWithinPartitions("conv_id", "page").mapInArrow(
        _aggregate_page_audits, from_arrow_schema(_AUDIT_SCHEMA)
    )
    audits = paged_audits.union(unpaged_audits.select(*_AUDIT_SCHEMA.names))
    if expected is None:
        return audits
    expected_ids = expected.select(
        F.col("conv_id").cast("long").alias("wanted")
    ).distinct()
    joined = audits.join(expected_ids, F.expr("conv_id <=> wanted"), "full").fillna(
        _EMPTY_AUDIT
    )
    return joined.withColumn("conv_id", F.coalesce("conv_id", "wanted")).drop("wanted")


def _edit_whole_conversations(df: DataFrame) -> DataFrame:
    """Compute edits once per distinct symbol sequence in a batch, since most sequences repeat."""

    @F.arrow_udf(from_arrow_type(_EDITS_TYPE))
    def find_min_cost_edits(symbols: pa.Array) -> pa.Array:
        encoded = symbols.dictionary_encode()
        solutions = [
            edits.cheapest_edits(sequence)
            for sequence in encoded.dictionary.to_pylist()
        ]
        return pa.array(solutions, _EDITS_TYPE).take(encoded.indices)

    pages = _group_into_pages(
        _flag_faults(df.repartition("conversation"), size=0), F.lit(0)
    )
    return pages.withColumns(
        {"edits": find_min_cost_edits("symbols"), "is_whole": F.lit(True)}
    )


def _edit_by_page(df: DataFrame, size: int, page_turns: int) -> DataFrame:
    """Compute the remaining costs at the end of each page, then its entry state, then its edits."""
    page_sql = f"{{}} DIV greatest(ceil(sqrt(count)), {page_turns})"
    is_last = F.expr(
        f"{page_sql.format('position')} = {page_sql.format('(count - 1)')} AS is_last"
    )
    pages = checkpoint(
        _group_into_pages(
            _flag_faults(df, size), F.expr(page_sql.format("position")), is_last
        )
    )
    page_state = pages.select(*_PAGE_KEYS, "symbols")

    def scan_pages(
        summary: Column, scan_fn: Callable, dtype: pa.DataType, name: str
    ) -> DataFrame:
        summaries = page_state.select(*_PAGE_KEYS, summary.alias("summary")).groupBy(
            "conversation"
        )
        collected = summaries.agg(
            ordered_list("page", "summary")["summary"].alias("all")
        )
        scanned = F.posexplode(_apply_udf(scan_fn, dtype, "all")).alias("page", name)
        return page_state.join(
            checkpoint(collected.select("conversation", scanned)), _PAGE_KEYS
        )

    page_costs = _apply_udf(edits.crossing_costs, pa.list_(_INT64_LIST_TYPE), "symbols")
    page_state = scan_pages(
        page_costs, edits.checkpoint_costs, pa.list_(_INT64_LIST_TYPE), "after"
    )
    exit_states = _apply_udf(edits.exit_states, _INT64_LIST_TYPE, "symbols", "after")
    page_state = scan_pages(exit_states, edits.entry_states, _INT64_LIST_TYPE, "entry")
    page_edits = _apply_udf(
        edits.block_edits, _EDITS_TYPE, "symbols", "after", "entry", "is_last"
    )
    joined = pages.join(page_state.drop("symbols"), _PAGE_KEYS)
    return joined.withColumns({"edits": page_edits, "is_whole": F.lit(False)})


def _flag_faults(df: DataFrame, size: int) -> DataFrame:
    """Add ``position`` and ``fault``, plus ``gaps`` and ``is_illegal`` relative to the prior row.

    ``size`` is the row count, or 0 if every conversation is known to fit in a single task.
    """
    initial = F.substring("role", 1, 1).alias("initial")
    df = df.withColumns(
        {"seen": F.struct("turn", initial), "digest": F.sha2("text", 256)}
    )
    ordered = OrderedGroups.of(df, ["conversation"], ["turn", "role", "text"], size)
    indexed = ordered.with_position().with_preceding("seen", 1, "before").rows
    indexed = checkpoint(indexed) if size else indexed
    dup_groups = OrderedGroups.of(
        indexed, ["conversation", "role", "digest"], ["position"], size
    )

    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    prev = F.get("before", 0)
    fault_conditions = (
        last_char == "",
        F.col("earlier_copies") > 0,
        ~last_char.isin(*".!?"),
    )
    fault_columns = {
        "fault": F.coalesce(*map(F.when, fault_conditions, FAULTS)),
        "gaps": F.greatest(F.col("turn") - prev["turn"] - 1, F.lit(0)),
        "is_illegal": ~F.concat(prev["initial"], initial).isin("su", "ua", "au"),
    }
    return dup_groups.with_position("earlier_copies").rows.withColumns(fault_columns)


def _group_into_pages(
    flagged: DataFrame, page: Column, *extra_keys: Column
) -> DataFrame:
    """Collect each page's ``rows`` in order, along with the ``symbols`` that encode them."""
    initial = F.col("seen.initial")
    code = F.when(initial.isin(*"sua"), initial).otherwise(edits.OTHER)
    symbol = F.when(F.isnull("fault"), code).when(
        F.col("fault") == "truncated", F.upper(code)
    )
    symbol = symbol.otherwise(edits.DOOMED).alias("symbol")
    pages = flagged.groupBy(
        "conversation", page.cast("long").alias("page"), *extra_keys
    ).agg(
        ordered_list("position", "turn", "role", "text", "fault", symbol).alias("rows"),
        F.sum("gaps").alias("gaps"),
        F.count_if("is_illegal").alias("illegal"),
    )
    return pages.withColumn("symbols", F.array_join("rows.symbol", ""))


def _build_repair_steps(pages: DataFrame) -> DataFrame:
    def build_step(edit: Column) -> Column:
        row = F.get("rows", edit["place"])
        return F.struct(
            edit["edit"].alias("edit"),
            row["turn"].alias("turn"),
            row["role"].alias("old_role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
            row["fault"].alias("fault"),
            F.coalesce(edit["new_role"], row["role"]).alias("role"),
        )

    conv_id = F.col("conversation.id").alias("conv_id")
    steps = F.transform("edits", build_step)
    return pages.select(
        conv_id, "page", "is_whole", "gaps", "illegal", steps.alias("steps")
    )


def _apply_udf(func: Callable, return_type: pa.DataType, *columns: str) -> Column:
    """Apply ``func`` to ``columns`` in an Arrow UDF, once per row (a page or conversation)."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_to_rows(rows: pa.Array) -> pa.Array:
        return pa.array([func(*row.values()) for row in rows.to_pylist()], return_type)

    return apply_to_rows(F.struct(*columns))


def _aggregate_page_audits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_pages(conv_id: int | None, pages: Iterator[dict]) -> dict:
        counts = Counter(dict.fromkeys(_COUNTS, 0))
        edit_codes = []
        digest, separator = hashlib.sha256(), b""
        for page in pages:
            counts.update({name: page[name] for name in _COUNTS})
            edit_codes.append(page["audit"])
            if page["lines"]:
                digest.update(separator + page["lines"])
                separator = b"\n"
        summary = {"audit": "".join(edit_codes), "repaired_sha256": digest.hexdigest()}
        return {"conv_id": conv_id, **counts, **summary}

    pages = (page for batch in batches for page in batch.to_pylist())
    audits = (merge_pages(*group) for group in groupby(pages, itemgetter("conv_id")))
    for audit_batch in batched(audits, 4096):
        yield pa.RecordBatch.from_pylist(list(audit_batch), _AUDIT_SCHEMA)
