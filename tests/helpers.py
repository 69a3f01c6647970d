import datetime as dt

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC datetime from ``YYYY-mm-dd HH:MM:SS``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(value: dt.datetime) -> dt.datetime:
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def feed_frame(spark, payloads, start="2026-03-02 00:00:00"):
    """Feed messages with arrival ids in list order, one second apart."""
    base = ts(start)
    rows = [(i, base + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "arrival_id bigint, received_at timestamp, payload string")


def ticker(pair, price, time, seq=None, bid="1.0", ask="1.1", quoted_seq=False):
    parts = ['"type":"ticker"']
    if seq is not None:
        parts.append(f'"sequence":"{seq}"' if quoted_seq else f'"sequence":{seq}')
    parts.append(f'"product_id":"{pair}"')
    if price is not None:
        parts.append(f'"price":"{price}"')
    if bid is not None:
        parts.append(f'"best_bid":"{bid}"')
    if ask is not None:
        parts.append(f'"best_ask":"{ask}"')
    parts.append(f'"time":"{time}"')
    return "{" + ",".join(parts) + "}"
