"""Reference SQL (DuckDB dialect) for the topic-position and progress-log reports,
over views named after the stored tables (``topic_messages``, ``stream_offsets``)."""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", prev_offset, next_offset, next_offset - prev_offset - 1 AS missing
FROM (SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_offset,
             "offset" AS next_offset
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE next_offset - prev_offset > 1"""

_PROGRESS = """(SELECT DISTINCT stream_id, batch_id, batch_ts, topic, "partition", end_offset FROM stream_offsets)"""

CHECKPOINT_REWINDS_SQL = f"""
SELECT stream_id, batch_id, topic, "partition", prev_end_offset, end_offset, prev_end_offset - end_offset AS rewound
FROM (SELECT *, lag(end_offset) OVER (PARTITION BY stream_id, topic, "partition" ORDER BY batch_id) AS prev_end_offset
      FROM {_PROGRESS})
WHERE end_offset < prev_end_offset"""

BATCH_THROUGHPUT_SQL = f"""
WITH o AS {_PROGRESS},
b AS (SELECT stream_id, batch_id, min(batch_ts) AS batch_ts FROM o GROUP BY 1, 2),
p AS (SELECT *, lag(batch_id) OVER w AS prev_batch_id, lag(batch_ts) OVER w AS prev_batch_ts
      FROM b WINDOW w AS (PARTITION BY stream_id ORDER BY batch_id)),
adv AS (
  SELECT o.stream_id, o.batch_id,
         greatest(o.end_offset - coalesce(prev.end_offset, 0), 0) AS advance, o.topic, o."partition"
  FROM o JOIN p USING (stream_id, batch_id)
  LEFT JOIN o AS prev ON prev.stream_id = o.stream_id AND prev.batch_id = p.prev_batch_id
                     AND prev.topic = o.topic AND prev."partition" = o."partition")
SELECT p.stream_id, p.batch_id, p.batch_ts, sum(advance)::BIGINT AS offsets,
       count(DISTINCT (adv.topic, adv."partition"))::INTEGER AS partitions,
       (epoch_us(p.batch_ts) - epoch_us(p.prev_batch_ts)) / 1e6 AS gap_seconds
FROM p JOIN adv USING (stream_id, batch_id)
WHERE p.prev_batch_id IS NOT NULL
GROUP BY p.stream_id, p.batch_id, p.batch_ts, p.prev_batch_ts"""

CONSUMER_LAG_SQL = """
WITH latest AS (SELECT topic, "partition", max("offset") + 1 AS latest_offset FROM topic_messages GROUP BY 1, 2),
committed AS (SELECT topic, "partition", arg_max(end_offset, (batch_id, stream_id)) AS committed
              FROM stream_offsets GROUP BY 1, 2)
SELECT l.topic, l."partition", l.latest_offset, c.committed, l.latest_offset - c.committed AS lag
FROM latest l LEFT JOIN committed c USING (topic, "partition")"""
