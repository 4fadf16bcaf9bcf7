"""Select the batch of landing zone data to ingest in a single run."""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently
from tradetrail.sources import filings, form_index
from tradetrail.sources.landing import Landing
from tradetrail.storage.scratch import ScratchSpace

# Maximum number of time ranges in a scan filter. Above this limit, the closest ranges are merged.
MAX_TIME_RANGES = 64

_SECONDS_PER_HOUR = 3600


def _filter_lines_by_fetch(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Filter lines to the given fetches, pushing down the ID range to avoid a full table scan."""
    min_id, max_id = fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    lines_in_range = lines.filter(F.col("fetch_id").between(min_id, max_id))
    return lines_in_range.join(fetches, "fetch_id", "left_semi")


def fetched_with(responses: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return all responses fetched in any hour with a match for the materialized keys in `wanted`.

    Joining on the keys would shuffle the bodies, so the join runs only on narrow columns to find
    the hours. Responses are written in time order, so data skipping prunes nearly all other hours.
    """
    fetched_at = F.col("fetched_at")
    matching = responses.join(wanted, wanted.columns, "left_semi")
    (hours,) = matching.agg(
        F.collect_set(F.floor(F.unix_seconds(fetched_at) / _SECONDS_PER_HOUR))
    ).first()
    predicates = [
        (fetched_at >= _hour_to_timestamp(first_hour))
        & (fetched_at < _hour_to_timestamp(last_hour + 1))
        for first_hour, last_hour in _coalesce_hour_ranges(hours)
    ]
    return responses.filter(reduce(or_, predicates, F.lit(False)))


def _coalesce_hour_ranges(hours: Iterable[int]) -> list[tuple[int, int]]:
    """Merge hours into at most `MAX_TIME_RANGES` inclusive ranges, split at the largest gaps."""
    hours = sorted(hours)
    gaps = [
        (prev_hour, next_hour)
        for prev_hour, next_hour in pairwise(hours)
        if next_hour - prev_hour > 1
    ]
    largest_gaps = sorted(
        heapq.nlargest(MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*hours[:1], *chain.from_iterable(largest_gaps), *hours[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def _hour_to_timestamp(hour: int) -> Column:
    return F.timestamp_seconds(F.lit(hour * _SECONDS_PER_HOUR))


@dataclass(frozen=True)
class IngestBatch:
    """Validated index fetches and their associated landing zone data."""

    landing: Landing
    judged: DataFrame
    is_partial: bool
    scratch: ScratchSpace

    @classmethod
    def of(
        cls, landing: Landing, scratch: ScratchSpace, fetches: DataFrame | None = None
    ) -> IngestBatch:
        """Validate all fetches, or only `fetches` if given. Other fetches' lines are not parsed."""
        if fetches is not None:
            landing = replace(
                landing,
                fetches=fetches,
                lines=_filter_lines_by_fetch(landing.lines, fetches),
            )
        validated_fetches = form_index.with_current_flag(
            form_index.validate_fetches(landing.fetches, landing.lines)
        )
        return cls(
            landing, scratch.save(validated_fetches), fetches is not None, scratch
        )

    @classmethod
    def of_days(
        cls, landing: Landing, scratch: ScratchSpace, days: Sequence[dt.date] | None
    ) -> IngestBatch:
        if days is None:
            return cls.of(landing, scratch)
        return cls.of(
            landing, scratch, landing.fetches.filter(F.col("index_date").isin(*days))
        )

    def current_entries(self) -> DataFrame:
        """Return the ownership entries from each day's current index."""
        return form_index.extract_ownership_entries(
            self.landing.lines, self.judged.filter("is_current")
        )

    def resolve(self, entries: DataFrame, is_sample: bool = False) -> DataFrame:
        """Match entries to their documents. Bodies are parsed in the scan stage and never shuffled.

        For a partial batch or sample, parse only the hours in which its directories were fetched.
        """
        listings = self.landing.listings
        documents = self.landing.documents
        if self.is_partial or is_sample:
            entries = self.scratch.save(entries)
            filing_dirs = self.scratch.save(entries.select("filing_dir").distinct())
            listings, documents = run_concurrently(
                entries.sparkSession,
                partial(fetched_with, listings, filing_dirs),
                partial(fetched_with, documents, filing_dirs),
            )
        return filings.resolve_entries(
            entries, listings, documents, self.landing.date_format
        )
