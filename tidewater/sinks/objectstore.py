"""S3-compatible object stores for the Parquet landing."""

from pyspark.sql import SparkSession


def object_store_settings(endpoint: str, access_key: str, secret_key: str,
                          path_style: bool = True, bucket: str | None = None) -> dict:
    """Hadoop S3A settings for a store at ``endpoint``. With ``bucket`` the settings are
    scoped to that bucket only, so several stores can be used in one session."""
    prefix = f"fs.s3a.bucket.{bucket}." if bucket else "fs.s3a."
    return {
        f"{prefix}endpoint": endpoint,
        f"{prefix}access.key": access_key,
        f"{prefix}secret.key": secret_key,
        f"{prefix}path.style.access": "true" if path_style else "false",
        "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def session_settings(settings: dict) -> dict:
    """The same settings as ``spark.hadoop.*`` options for ``SparkSession.builder``."""
    return {f"spark.hadoop.{k}": v for k, v in settings.items()}


def configure_object_store(spark: SparkSession, endpoint: str, access_key: str, secret_key: str,
                           path_style: bool = True, bucket: str | None = None) -> dict:
    """Applies the settings to the running session's Hadoop configuration. Keys come
    from the caller; nothing is read from the environment or written to logs."""
    settings = object_store_settings(endpoint, access_key, secret_key, path_style, bucket)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in settings.items():
        conf.set(k, v)
    return settings


def s3a_path(bucket: str, key: str) -> str:
    return f"s3a://{bucket}/{key.lstrip('/')}"
