"""Settings for S3-compatible object storage (path-style access, e.g. a MinIO endpoint).

Credentials are read from the environment of the process that builds the session and are
never written into code. These are plain ``spark.hadoop.fs.s3a.*`` settings; scans and
sinks then use ``s3a://bucket/key`` paths unchanged.
"""

from __future__ import annotations

import os


def object_store_settings(endpoint: str, ssl: bool = False,
                          access_key_env: str = "AWS_ACCESS_KEY_ID",
                          secret_key_env: str = "AWS_SECRET_ACCESS_KEY") -> dict:
    """Session settings for an S3A endpoint; pass the result to ``build_session(extra=...)``."""
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if ssl else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    access, secret = os.environ.get(access_key_env), os.environ.get(secret_key_env)
    if access and secret:
        conf["spark.hadoop.fs.s3a.access.key"] = access
        conf["spark.hadoop.fs.s3a.secret.key"] = secret
    return conf
