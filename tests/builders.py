"""Small hand-made log and raw rows for edge-case tests."""

from pyspark.sql import types as T

from staryard.config import REPO_URL_PREFIX

DOWNLOAD_LOG_SCHEMA = T.StructType([
    T.StructField("day_id", T.IntegerType()),
    T.StructField("file", T.StructType([T.StructField("project", T.StringType()),
                                        T.StructField("version", T.StringType())])),
    T.StructField("details", T.StructType([
        T.StructField("installer", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("python", T.StringType()),
    ])),
])

REPO_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("day_id", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("repo", T.StructType([T.StructField("url", T.StringType())])),
    T.StructField("payload", T.StringType()),
])


def download_log(spark, rows):
    """rows: (day_id, project, version, python, installer); installer None means a NULL record."""
    data = [
        (d, (p, v), ((None if i is None else (i,)), py))
        for d, p, v, py, i in rows
    ]
    return spark.createDataFrame(data, DOWNLOAD_LOG_SCHEMA)


def repo_log(spark, rows):
    """rows: (day_id, type, path, payload); path None means a NULL repo record."""
    data = [
        (n, d, t, (None if path is None else (REPO_URL_PREFIX + path,)), payload)
        for n, (d, t, path, payload) in enumerate(rows)
    ]
    return spark.createDataFrame(data, REPO_LOG_SCHEMA)


# Download log rows: ordinary, same group, regex miss, mirror, NULL installer,
# empty installer with NULL python, and a project without a repository.
EDGE_DOWNLOADS = [
    (20240101, "alpha", "0.2", "3.6.4", "pip"),
    (20240101, "alpha", "0.2", "3.6.1", "pip"),
    (20240101, "alpha", "0.10", "3", "Browser"),
    (20240101, "alpha", "0.2", "3.6.4", "bandersnatch"),
    (20240101, "alpha", "0.2", "3.6.4", None),
    (20240102, "alpha", "0.2", None, ""),
    (20240101, "beta", "0.2", "3.7rc1", "pip"),
]

# Repository events: counted fork, push and closed PR; another owner; events
# without a measure; a dropped type; a case-only name; empty and slash-less
# paths; an empty owner; activity on a day without downloads.
EDGE_EVENTS = [
    (20240101, "ForkEvent", "u1/alpha", "{}"),
    (20240101, "PushEvent", "u1/alpha", '{"distinct_size":3}'),
    (20240101, "PushEvent", "u2/alpha", '{"distinct_size":2}'),
    (20240101, "PullRequestEvent", "u1/alpha", '{"action":"closed"}'),
    (20240101, "PullRequestEvent", "u3/alpha", '{"action":"opened"}'),
    (20240101, "PushEvent", "u3/alpha", '{"distinct_size":0}'),
    (20240101, "WatchEvent", "u4/alpha", "{}"),
    (20240101, "ForkEvent", "u1/Alpha", "{}"),
    (20240101, "ForkEvent", "u1/", "{}"),
    (20240101, "ForkEvent", "noslash", "{}"),
    (20240102, "ForkEvent", "/alpha", "{}"),
    (20240103, "ForkEvent", "u1/alpha", "{}"),
]
