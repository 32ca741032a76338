SELECT msg_shard,
       lag(msg_offset) OVER shard + 1 AS first_lost,
       msg_offset - 1 AS last_lost,
       last_lost - first_lost + 1 AS n_lost,
       make_timestamp(epoch_us(lag(arrived_at) OVER shard)) AS lost_after,
       make_timestamp(epoch_us(arrived_at)) AS lost_before
FROM scoring_messages
WINDOW shard AS (PARTITION BY msg_shard ORDER BY msg_offset, arrived_at)
QUALIFY n_lost > 0
