"""Reports over a table folder: ``report(spark, tables_dir) -> DataFrame``.

Each function reads the tables it needs and applies one operator with its
default parameters.  Arrays are returned as arrays; callers that need text
use :mod:`earshot.functions.tuples`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import centers, history, minhash, pairs, plays, quality, recommend, refinement, sets, similarity, sketches, words
from earshot.sources import drops, saved
from earshot.session import DEFAULT_ANCHOR
from earshot.sources.tables import read_listens, read_table


def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listens(spark, tables_dir)


# -- plays and audiences ---------------------------------------------------


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per artist; repeated plays count."""
    return plays.play_counts(_listens(spark, tables_dir))


def listener_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's distinct listeners (untrimmed) as a sorted array."""
    return plays.listener_sets(_listens(spark, tables_dir))


def listener_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per artist."""
    return plays.listener_counts(_listens(spark, tables_dir))


def artist_user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (artist, user) edge per play, users as stored."""
    return plays.artist_user_pairs(_listens(spark, tables_dir))


def artist_user_pairs_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (artist, user) edge per play, users Java-trimmed."""
    return plays.artist_user_pairs(_listens(spark, tables_dir), trim=True)


def count_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct artist names."""
    return plays.count_artists(_listens(spark, tables_dir))


def lookup_artist_plays(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """One artist's play count by exact name."""
    return plays.lookup_artist_plays(_listens(spark, tables_dir), anchor)


def lookup_artist_listeners(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """One artist's listener set by exact name."""
    return plays.lookup_artist_listeners(_listens(spark, tables_dir), anchor)


def lookup_artist_signature(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """One artist's 20-slot signature by exact name."""
    return minhash.lookup_artist_signature(_listens(spark, tables_dir), anchor)


def user_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (user, artist) with first and last play time."""
    return plays.user_artist_plays(_listens(spark, tables_dir))


def track_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per (artist, track)."""
    return plays.track_play_counts(_listens(spark, tables_dir))


def user_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: plays, distinct artists, active period."""
    return plays.user_play_counts(_listens(spark, tables_dir))


def artist_play_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: plays, first and last play."""
    return plays.artist_play_span(_listens(spark, tables_dir))


def daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per UTC day."""
    return plays.daily_plays(_listens(spark, tables_dir))


def play_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists per play count."""
    return plays.play_count_histogram(_listens(spark, tables_dir))


def top_artists_by_plays(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most played artists."""
    return plays.top_artists_by_plays(_listens(spark, tables_dir), k)


def top_artists_by_listeners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k artists with most distinct listeners."""
    return plays.top_artists_by_listeners(_listens(spark, tables_dir), k)


# -- data quality ------------------------------------------------------------


def duplicate_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical play rows occurring more than once."""
    return quality.duplicate_plays(_listens(spark, tables_dir))


def implausible_timestamps(
    spark: SparkSession, tables_dir: str, lo: str = "2000-01-01T00:00:00Z", hi: str = "2009-06-20T00:00:00Z"
) -> DataFrame:
    """Plays with a missing or out-of-window time."""
    return quality.implausible_timestamps(_listens(spark, tables_dir), lo, hi)


def artist_id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by several artist ids."""
    return quality.artist_id_name_conflicts(_listens(spark, tables_dir))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names differing only in case or surrounding white space."""
    return quality.artist_name_variants(_listens(spark, tables_dir))


def user_id_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids that are not plain ``user_`` plus digits."""
    return quality.user_id_anomalies(_listens(spark, tables_dir))


# -- MinHash -----------------------------------------------------------------


def user_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trimmed user's 20 hash values."""
    return minhash.user_hashes(_listens(spark, tables_dir))


def hash_collision_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users sharing an identical 20-slot hash vector."""
    return minhash.hash_collision_classes(_listens(spark, tables_dir))


def minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every artist's 20-slot signature from its plays."""
    return minhash.minhash_signatures(_listens(spark, tables_dir))


# -- similarity to one anchor ------------------------------------------------


def jaccard_to_anchor(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Exact Jaccard distance of every artist to the anchor."""
    return similarity.jaccard_to_anchor(_listens(spark, tables_dir), anchor)


def close_artists_exact(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, limit: float = 0.85
) -> DataFrame:
    """Artists strictly below the exact-distance limit."""
    return similarity.close_artists_exact(_listens(spark, tables_dir), anchor, limit)


def count_close_artists(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, limit: float = 0.85
) -> DataFrame:
    """Number of artists strictly below the exact-distance limit."""
    return similarity.count_close_artists(_listens(spark, tables_dir), anchor, limit)


def minhash_to_anchor(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Estimated distance of every artist to the anchor."""
    return similarity.minhash_to_anchor(_listens(spark, tables_dir), anchor)


def close_artists_minhash(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, limit: float = 0.65
) -> DataFrame:
    """Artists at most the estimated-distance limit."""
    return similarity.close_artists_minhash(_listens(spark, tables_dir), anchor, limit)


def anchor_shared_listeners(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Shared listeners with the anchor and both audience sizes."""
    return similarity.anchor_shared_listeners(_listens(spark, tables_dir), anchor)


def exact_vs_minhash_to_anchor(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Exact distance against MinHash estimate, per artist."""
    return similarity.exact_vs_minhash_to_anchor(_listens(spark, tables_dir), anchor)


# -- words -------------------------------------------------------------------


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return words.word_counts(read_table(spark, tables_dir, "text_lines"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words."""
    return words.top_words(read_table(spark, tables_dir, "text_lines"), k)


# -- saved lines and merges --------------------------------------------------


def read_listener_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved set lines reloaded as artist and sorted user array."""
    return saved.parse_set_lines(read_table(spark, tables_dir, "set_lines"))


def set_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved set lines that cannot be reloaded."""
    return saved.set_lines_quarantine(read_table(spark, tables_dir, "set_lines"))


def read_signature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved signature lines reloaded as artist and 20-value array."""
    return saved.parse_signature_lines(read_table(spark, tables_dir, "signature_lines"))


def signature_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved signature lines that cannot be reloaded."""
    return saved.signature_lines_quarantine(read_table(spark, tables_dir, "signature_lines"))


def signatures_from_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures of the stored sets, unioned per artist."""
    return minhash.signatures_from_sets(saved.parse_set_lines(read_table(spark, tables_dir, "set_lines")))


def merge_listener_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sets united with the play log's trimmed listeners."""
    stored = saved.parse_set_lines(read_table(spark, tables_dir, "set_lines"))
    return sets.merge_sets_with_plays(stored, _listens(spark, tables_dir))


def merge_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored signatures folded with the play log's signatures."""
    stored = saved.parse_signature_lines(read_table(spark, tables_dir, "signature_lines"))
    return sets.merge_signatures_with_plays(stored, _listens(spark, tables_dir))


def listen_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw drop lines that cannot be loaded or carry an unreadable time."""
    return drops.drop_lines_quarantine(read_table(spark, tables_dir, "listen_lines"))


# -- cluster centers ---------------------------------------------------------


def _center_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "center_lines")


def read_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centers of every accepted center file, values as doubles."""
    return centers.read_centers(_center_lines(spark, tables_dir))


def center_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of each accepted center file."""
    return centers.center_keys(centers.read_centers(_center_lines(spark, tables_dir)))


def lookup_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member row with its center's values, null when absent."""
    loaded = centers.read_centers(_center_lines(spark, tables_dir))
    return centers.lookup_centers(read_table(spark, tables_dir, "center_members"), loaded)


def upsert_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Center files applied in path order; the latest file holding a key wins."""
    return centers.upsert_centers(centers.read_centers(_center_lines(spark, tables_dir)))


def center_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per center file: whether it loads and why not."""
    return centers.center_file_validation(_center_lines(spark, tables_dir))


def center_member_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each center's members played, with the artists' places in the center file."""
    members, columns = (read_table(spark, tables_dir, name) for name in ("center_members", "center_columns"))
    return refinement.member_profiles(members, centers.read_centers(_center_lines(spark, tables_dir)), columns, _listens(spark, tables_dir))


# -- listening over time -----------------------------------------------------


def listening_sessions(spark: SparkSession, tables_dir: str, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each listener's plays split at pauses of more than half an hour."""
    return history.listening_sessions(_listens(spark, tables_dir), pause)


def weekly_artist_chart(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most played artists of every week, with their place in the week before."""
    return history.weekly_artist_chart(_listens(spark, tables_dir), k)


def artist_transitions(spark: SparkSession, tables_dir: str, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Which artist listeners turn to right after each artist."""
    return history.artist_transitions(_listens(spark, tables_dir), pause)


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the listeners who started in a month play in each later one."""
    return history.listener_retention(_listens(spark, tables_dir))


# -- similar pairs -----------------------------------------------------------


def all_pairs_jaccard(spark: SparkSession, tables_dir: str, limit: float = 0.85) -> DataFrame:
    """All artist pairs below an exact distance (prefix-filtered similarity join)."""
    return pairs.all_pairs_jaccard(_listens(spark, tables_dir), limit)


def all_pairs_minhash(spark: SparkSession, tables_dir: str, limit: float = 0.65) -> DataFrame:
    """All artist pairs within an estimated distance (exact banded candidates)."""
    return pairs.all_pairs_minhash(_listens(spark, tables_dir), limit)


def jaccard_for_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distance of every pair agreeing in at least 7 of 20 slots."""
    return pairs.jaccard_for_pairs(_listens(spark, tables_dir), 7)


def minhash_for_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash estimate of every pair below exact distance 0.85."""
    return pairs.minhash_for_pairs(_listens(spark, tables_dir), 0.85)


def top_similar_artists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each artist's k nearest artists among those sharing a listener."""
    return pairs.top_similar_artists(_listens(spark, tables_dir), k)


def top_similar_artists_within(spark: SparkSession, tables_dir: str, k: int = 10, limit: float = 0.85) -> DataFrame:
    """Each artist's nearest artists below a distance limit."""
    return pairs.top_similar_artists_within(_listens(spark, tables_dir), k, limit)


def lsh_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Very similar pairs found by banded LSH, with exact distances."""
    return pairs.lsh_candidate_pairs(_listens(spark, tables_dir))


def artist_similarity_components(spark: SparkSession, tables_dir: str, limit: float = 0.85) -> DataFrame:
    """Connected components of artists linked below an exact distance."""
    return pairs.artist_similarity_components(_listens(spark, tables_dir), limit)


def artist_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the kind "who plays these artists also plays that one"."""
    return recommend.artist_association_rules(_listens(spark, tables_dir))


# -- sketches ----------------------------------------------------------------


def approx_listener_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist (HyperLogLog++)."""
    return sketches.approx_listener_counts(_listens(spark, tables_dir))


def estimated_jaccard_to_anchor(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Estimated distance to the anchor from 128-slot MinHash sketches."""
    return sketches.estimated_jaccard_to_anchor(_listens(spark, tables_dir), anchor)


def approx_plays_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per listener."""
    return sketches.approx_plays_per_user_quantiles(_listens(spark, tables_dir))
