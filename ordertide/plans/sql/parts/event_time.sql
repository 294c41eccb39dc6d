CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
     THEN make_timestamp(epoch_us(try_cast(timestamp AS TIMESTAMPTZ)))
     WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?')
     THEN try_cast(timestamp AS TIMESTAMP) END
