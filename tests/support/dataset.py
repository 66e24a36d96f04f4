"""Compute reference results from a directory of the standard tables using DuckDB and pure Python."""

from collections import defaultdict
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from tests.support import plain


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def newest(rows, group_key, sort_key):
    return {
        key: max(group, key=sort_key)
        for key, group in group_by(rows, group_key).items()
    }


def verdict(fetch):
    """Return ``(status, selector, text)`` for a fetch attempt, treating a missing fetch as failed."""
    if fetch is None or getattr(fetch, "error", None) is not None or fetch.html is None:
        return "failed", None, None
    selector, text = plain.article(fetch.html)
    return "ok" if selector else "not_found", selector, text


def content(fetch):
    status, _, text = verdict(fetch)
    return {"ok": text, "not_found": plain.NOT_FOUND, "failed": plain.FAILED}[status]


def clean_pair(question, answer, is_article):
    """Return the cleaned pair with case preserved, or None if preprocessing filters it out."""
    if None in (plain.null_if_missing(question), plain.null_if_missing(answer)):
        return None
    if is_article and answer == plain.NOT_FOUND:
        return None
    return plain.clean(question), plain.clean(answer)


class ReferenceDataset:
    def __init__(self, path):
        self.path = str(path)

    def rows(self, table):
        records = pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
        return [SimpleNamespace(**record) for record in records]

    def once_each(self, table, id_column):
        return list({getattr(row, id_column): row for row in self.rows(table)}.values())

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table_path in Path(self.path).glob("*.parquet"):
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
            return connection.sql(query).to_arrow_table()

    @cached_property
    def entries(self):
        files = self.rows("keyword_files")
        return [
            (file.file_id, *entry)
            for file in files
            for entry in plain.keywords(file.body)
        ]

    @cached_property
    def hits_by_keyword(self):
        latest_replies = newest(
            self.rows("search_replies"),
            lambda r: r.keyword,
            lambda r: (r.fetched_at, r.reply_id),
        )
        return defaultdict(
            list,
            {
                keyword: plain.hits(reply.body)[:10]
                for keyword, reply in latest_replies.items()
            },
        )

    @cached_property
    def latest_fetches(self):
        fetches = self.rows("page_fetches")
        return newest(
            fetches,
            lambda fetch: fetch.url,
            lambda fetch: (fetch.fetched_at, fetch.fetch_id),
        )

    @cached_property
    def collected_articles(self):
        return [
            (file_id, position, hit_pos, *hit, content(self.latest_fetches.get(hit[1])))
            for file_id, position, keyword in self.entries
            for hit_pos, hit in enumerate(self.hits_by_keyword[keyword])
        ]

    @cached_property
    def cased_corpus(self):
        """List ``(origin, row_id, input, output)``, cleaned but not lower-cased."""
        rows = [
            ("old", row.pair_id, row.input, row.output)
            for row in self.rows("legacy_pairs")
        ]
        rows += [
            ("new", a.article_id, a.title, a.content)
            for a in self.rows("scraped_articles")
        ]
        cleaned = ((row[:2], clean_pair(*row[2:], row[0] == "new")) for row in rows)
        return [(*key, *pair) for key, pair in cleaned if pair]

    @cached_property
    def corpus(self):
        return [(*row[:2], row[2].lower(), row[3].lower()) for row in self.cased_corpus]

    @cached_property
    def scored(self):
        """Map ``(model, example_id)`` to the latest non-null prediction, its example and ROUGE scores."""
        examples = {
            e.example_id: e for e in self.rows("eval_pairs") if e.output is not None
        }
        latest_predictions = newest(
            (p for p in self.rows("model_predictions") if p.prediction is not None),
            lambda p: (p.model, p.example_id),
            lambda p: (p.predicted_at, p.prediction_id),
        )
        return {
            key: SimpleNamespace(
                model=key[0],
                prediction=row.prediction,
                example=examples[key[1]],
                scores=plain.rouge(row.prediction, examples[key[1]].output),
            )
            for key, row in latest_predictions.items()
            if key[1] in examples
        }
