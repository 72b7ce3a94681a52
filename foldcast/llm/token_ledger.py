"""Incremental token totals by source, language and tokenizer version.

Each batch of changes is converted to signed delta *entries*: one that reverses the stored count of
each affected document, and one that adds its new count. Totals are updated by adding these deltas,
so no text is counted twice. Entries and totals are committed atomically with a single rename.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm.frames import Columns, annotate_texts
from foldcast.llm.tokens import Tokenizer
from foldcast.session import create_local_df
from foldcast.storage import files
from foldcast.storage.scratch import materialize

# In ascending precedence; breaks ties between changes to a document with the same sequence number.
ACTIONS = ("insert", "revise", "delete")

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_ENTRY_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` for the full text (0 if null or empty) and the ``tokenizer`` version."""

    def count_batch(texts: pa.Array) -> Columns:
        return {"n_tokens": [len(tokenizer.encode(text)) for text in texts.to_pylist()]}

    counted_df = annotate_texts(docs, text_column, "n_tokens bigint", count_batch)
    return counted_df.withColumn("tokenizer", F.lit(tokenizer.version))


def _aggregate_net_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return entries.groupBy(*keys).agg(*sums).filter("n_documents != 0 OR n_tokens != 0")


def _normalize_changes(changes: DataFrame) -> DataFrame:
    existing_cols = {name.lower() for name in changes.columns}
    optional_cols = ("action", "sequence", "source", "lang", "n_tokens")
    changes = changes.withColumns(
        {name: F.lit(None) for name in optional_cols if name not in existing_cols}
    )
    action = F.coalesce(F.col("action").cast("string"), F.lit("insert"))
    action_error = F.raise_error(F.concat(F.lit("Unknown ledger action: "), action))
    return changes.select(
        F.col("doc_id").cast("bigint"),
        *(F.col(name).cast("string") for name in _GROUP_KEYS),
        F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.col("sequence").cast("bigint"),
        F.when(action.isin(*ACTIONS), action).otherwise(action_error).alias("action"),
    )


def compute_delta_entries(changes: DataFrame, existing_entries: DataFrame) -> DataFrame:
    """Return the signed deltas that apply a batch of changes on top of ``existing_entries``."""
    changes = materialize(_normalize_changes(changes))
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias(
        "precedence"
    )
    change = F.struct("sequence", precedence, "n_tokens", "source", "lang", "action")
    keyed_changes = changes.filter("doc_id IS NOT NULL")
    upserts = (
        keyed_changes.groupBy("doc_id", "tokenizer")
        .agg(F.max(change).alias("last"))
        .select("doc_id", "tokenizer", "last.*", F.lit(1).alias("n_documents"))
        .filter("action != 'delete'")
    )
    changed_keys = keyed_changes.selectExpr(
        "doc_id AS changed_id", "tokenizer AS changed_tokenizer"
    )
    reversals = existing_entries.join(
        changed_keys,
        F.expr("doc_id = changed_id AND tokenizer <=> changed_tokenizer"),
        "semi",
    ).withColumns(
        {"n_documents": -F.col("n_documents"), "n_tokens": -F.col("n_tokens")}
    )
    sign = F.when(F.col("action") == "delete", -1).otherwise(1)
    adjustments = changes.filter("doc_id IS NULL").withColumns(
        {"n_documents": sign, "n_tokens": sign * F.col("n_tokens")}
    )
    upserts, adjustments = (
        df.select(existing_entries.columns) for df in (upserts, adjustments)
    )
    return _aggregate_net_totals(
        reversals.union(upserts).union(adjustments), ["doc_id", *_GROUP_KEYS]
    )


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. Summing the entries of commits ``base`` to ``number`` gives its state."""

    number: int = 0
    batch: str | None = None
    base: int = 1


@dataclass(frozen=True)
class TokenLedger:
    """A versioned ledger of token counts, stored in ``folder``.

    Every ``compact_every`` commits the entries are compacted into one balance per document, so the
    cost of a commit does not grow with the length of the history.
    """

    spark: SparkSession
    folder: str
    compact_every: int = 32

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``.

        ``as_of`` is a 1-based commit number and defaults to the latest. A null source or language
        forms its own group, and groups with no remaining documents are omitted.
        """
        commit_number = self._head().number if as_of is None else as_of
        return self._read(
            "totals", _TOTALS_SCHEMA, range(max(commit_number, 1), commit_number + 1)
        )

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch idempotently. Return False if ``batch_id`` was already committed.

        ``changes`` requires ``doc_id`` and ``tokenizer``, and may have ``action``, ``sequence``,
        ``source``, ``lang`` and ``n_tokens``; other columns are ignored. An insert or revision
        upserts the document's count, source and language, and a delete removes it. A null action
        defaults to insert and a null count to 0. Changes to the same document are deduplicated by
        highest ``sequence``, then latest position in ``ACTIONS``, then highest count. Deleting an
        unknown document is a no-op. Rows without an id cannot be tracked: each adds its count,
        or subtracts it if it is a delete. An empty batch is recorded but leaves totals unchanged.

        Writers may run concurrently or crash at any point. On a commit conflict, the writer
        retries against the new head commit.
        """
        while True:
            head = self._head()
            if head.batch is not None:
                files.make_folder(self.spark, self._receipt(head.batch))
            if files.exists(self.spark, self._receipt(batch_id)):
                return False
            files.make_folder(self.spark, f"{self.folder}/commits")
            with files.staging(self.spark, self.folder) as staging_dir:
                self._write(staging_dir, head, batch_id, changes)
                if files.move(self.spark, staging_dir, self._path(head.number + 1)):
                    return True

    def sink(self, stream_name: str) -> Callable[[DataFrame, int], bool]:
        """Return a ``foreachBatch`` function that applies each micro-batch exactly once."""
        return lambda changes, epoch_id: self.commit(
            f"{stream_name}/{epoch_id}", changes
        )

    def _write(
        self, staging_dir: str, head: _Commit, batch_id: str, changes: DataFrame
    ) -> None:
        history = range(head.base, head.number + 1)
        existing_entries = self._read("entries", _ENTRY_SCHEMA, history)
        entries = materialize(compute_delta_entries(changes, existing_entries))
        base = head.base
        totals = _aggregate_net_totals(
            self.totals(head.number).unionByName(entries.drop("doc_id")), _GROUP_KEYS
        )
        totals.write.parquet(f"{staging_dir}/totals")
        if len(history) >= self.compact_every:
            entries = _aggregate_net_totals(
                existing_entries.unionByName(entries), ["doc_id", *_GROUP_KEYS]
            )
            base = head.number + 1
        entries.write.parquet(f"{staging_dir}/entries")
        files.write_json(
            self.spark, f"{staging_dir}/commit.json", {"batch": batch_id, "base": base}
        )

    def _head(self) -> _Commit:
        if not (
            commit_dirs := files.list_children(self.spark, f"{self.folder}/commits")
        ):
            return _Commit()
        commit_number = int(commit_dirs[-1])
        return _Commit(
            commit_number,
            **files.read_json(self.spark, f"{self._path(commit_number)}/commit.json"),
        )

    def _read(self, dataset: str, schema: str, commits: range) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(
            *(f"{self._path(n)}/{dataset}" for n in commits)
        )

    def _path(self, commit_number: int) -> str:
        return f"{self.folder}/commits/{commit_number:012d}"

    def _receipt(self, batch_id: str) -> str:
        """Return the path of the marker that records a batch as committed.

        Each writer first creates the head commit's marker, so every earlier batch has one.
        """
        return f"{self.folder}/batches/{sha256(batch_id.encode()).hexdigest()}"
