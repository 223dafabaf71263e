"""Structured Streaming versions of the jobs: sources read from the earliest
offset, progress kept in checkpoints, exactly-once topic folders and stores."""

from keyloom.streaming.jobs import (
    command_ingest,
    materialize_store,
    stream_count,
    stream_derive_facts,
    stream_players_by_state,
    stream_scan,
    stream_table_aggregate,
    stream_table_count,
    stream_table_latest,
    stream_uppercase,
    stream_uppercase_keyed,
    stream_word_count,
    topic_sink,
    stream_sliding_count,
    stream_sliding_updates,
    stream_sliding_reduce,
    stream_sliding_aggregate,
    word_count_sliding,
    sliding_word_table_chain,
)
