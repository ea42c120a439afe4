"""Face images: inventory, pixel vectors, PCA and SVD.

Input: ``face_images`` (path "faces/PERSON/FILE.png", bytes).  Images are
decoded once per run into a written pixel table (undecodable files go to a
quarantine with their path), then centred; the d x d Gram matrix of the
centred rows gives components and singular values, and row scores are
computed back on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.decompose import (centre, centred_factor, fix_signs, numerical_rank, project,
                                         singular_values, spark_svd)
from tessera.operators.matching import DISTANCE, best_matches
from tessera.plans.common import parent_folder, small_frame
from tessera.session import new_run_dir
from tessera.sources.images import decode_images
from tessera.sources.tables import read_table, write_delimited, write_table

SIDE = 50
WIDTH = SIDE * SIDE
K = 10


def image_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes per person folder, undecodable files included."""
    images = read_table(spark, base_dir, "face_images")
    return images.groupBy(parent_folder("path").alias("person")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes"))


@dataclass
class PixelTables:
    decoded: DataFrame     # path, person, pixels, error, status (one row per file)
    pixels: DataFrame      # path, person, pixels
    quarantine: DataFrame  # path, error
    run_dir: str


def decode_faces(spark: SparkSession, base_dir: str, job: str) -> PixelTables:
    """Decode every image once into one table partitioned by status.

    ``status=ok`` holds the pixel vectors, ``status=quarantine`` the files
    that did not decode, with their path and the decoder's message.
    """
    run = new_run_dir(spark, job)
    decoded = decode_images(read_table(spark, base_dir, "face_images"), SIDE, SIDE)
    labelled = decoded.select(
        "path", parent_folder("path").alias("person"), "pixels", "error",
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"))
    table = write_table(labelled, f"{run}/images", partition_by=["status"])
    pixels = table.filter(F.col("status") == "ok").select("path", "person", "pixels")
    quarantine = table.filter(F.col("status") == "quarantine").select("path", "error")
    return PixelTables(table, pixels, quarantine, run)


def face_pixel_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """2,500 grey values per decodable image; undecodable files are quarantined."""
    return decode_faces(spark, base_dir, "face_pixels").pixels


def face_matrix_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and width of the pixel matrix, and the number of files that did not decode."""
    decoded = decode_faces(spark, base_dir, "face_shape").decoded
    ok = F.col("error").isNull()
    return decoded.agg(F.count_if(ok).alias("n_rows"),
                       F.coalesce(F.max(F.when(ok, F.size("pixels"))), F.lit(WIDTH)).cast("int")
                       .alias("n_cols"),
                       F.count_if(~ok).alias("n_skipped"))


@dataclass
class FaceMatrix:
    """The decoded pixels and what is known of the centred matrix."""

    pixels: DataFrame
    means: np.ndarray
    values: np.ndarray     # singular values, descending
    vectors: np.ndarray    # right singular vectors, one per column
    run_dir: str

    def components(self, k: int) -> np.ndarray:
        return fix_signs(self.vectors[:, :k])

    def scores(self, basis: np.ndarray, out: str, scale: np.ndarray | None = None) -> DataFrame:
        return project(self.pixels, "pixels", basis, out, scale=scale, means=self.means)


def face_matrix(spark: SparkSession, base_dir: str, job: str) -> FaceMatrix:
    tables = decode_faces(spark, base_dir, job)
    means, factor = centred_factor(tables.pixels, "pixels")
    return FaceMatrix(tables.pixels, means, *singular_values(factor, least=K), tables.run_dir)


def _components_frame(spark: SparkSession, comps: np.ndarray) -> DataFrame:
    rows = [(int(c), int(p), float(comps[p, c]))
            for c in range(comps.shape[1]) for p in range(comps.shape[0])]
    return small_frame(spark, rows, "component int, pixel int, loading double")


def write_matrix_lines(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    """One delimited line per matrix row, in row order."""
    lines = [(i, ",".join(repr(float(v)) for v in matrix[i])) for i in range(matrix.shape[0])]
    df = small_frame(spark, lines, "i int, line string").orderBy("i").coalesce(1).select("line")
    write_delimited(df, path, sep="\t")


def face_principal_components(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """Top-k components of the centred pixel matrix in long form; loadings written one line per pixel."""
    faces = face_matrix(spark, base_dir, "face_pca")
    comps = faces.components(k)
    write_matrix_lines(spark, comps, f"{faces.run_dir}/loadings_csv")
    return _components_frame(spark, comps)


def face_projection(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """Scores of every centred image on the top-k components."""
    faces = face_matrix(spark, base_dir, "face_projection")
    comps = faces.components(k)
    return faces.scores(comps, "scores")


def face_nearest_match(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """For every decodable image, the other image with the nearest component scores (ties by path)."""
    faces = face_matrix(spark, base_dir, "face_match")
    comps = faces.components(k)
    scores = write_table(faces.scores(comps, "vec").withColumnRenamed("path", "id"),
                         f"{faces.run_dir}/scores")
    found = best_matches(scores.withColumn("skip", F.array("id")), scores, 1, DISTANCE)
    return scores.select("id").join(found, "id", "left").select(
        F.col("id").alias("path"), parent_folder("id").alias("person"), F.col("match").alias("match_path"),
        parent_folder("match").alias("match_person"), F.col("score").alias("distance"))


def face_svd(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """U of the rank-k SVD of the centred matrix; s and V are written alongside."""
    faces = face_matrix(spark, base_dir, "face_svd")
    rank = min(k, numerical_rank(faces.values, WIDTH))
    s, v = faces.values[:rank], faces.components(rank)
    write_matrix_lines(spark, s.reshape(1, -1), f"{faces.run_dir}/singular_values_csv")
    write_matrix_lines(spark, v, f"{faces.run_dir}/v_csv")
    return faces.scores(v, "u", scale=s)


def face_singular_spectrum(spark: SparkSession, base_dir: str, k: int = 300) -> DataFrame:
    """The k largest singular values (at most the rank), also written as one delimited line."""
    faces = face_matrix(spark, base_dir, "face_spectrum")
    s = faces.values[:min(k, numerical_rank(faces.values, WIDTH))]
    write_matrix_lines(spark, s.reshape(1, -1), f"{faces.run_dir}/spectrum_csv")
    return small_frame(spark, [(i + 1, float(v)) for i, v in enumerate(s)], "i int, value double")


def face_pca_svd_agreement(spark: SparkSession, base_dir: str, k: int = K,
                           tolerance: float = 1e-6) -> DataFrame:
    """Images whose SVD scores U*s match their PCA projection, one sign per component.

    PCA comes from the triangular factor of the matrix; the SVD independently
    from ``RowMatrix.computeSVD``.  Each SVD component's sign is aligned with
    its PCA component before rows are compared within ``tolerance``.
    """
    faces = face_matrix(spark, base_dir, "face_agreement")
    comps = faces.components(k)
    s, v = spark_svd(centre(faces.pixels, "pixels", faces.means), "pixels", k)
    width = min(comps.shape[1], v.shape[1])
    signs = np.sign(np.sum(comps[:, :width] * v[:, :width], axis=0))
    signs[signs == 0] = 1.0
    both = np.hstack([comps[:, :width], v[:, :width] * signs])
    scored = faces.scores(both, "scores")
    close = F.forall(F.sequence(F.lit(0), F.lit(width - 1)),
                     lambda j: F.abs(F.element_at("scores", j + 1) -
                                     F.element_at("scores", j + 1 + width)) <= tolerance)
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(close).alias("n_match"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

IMAGE_INVENTORY_SQL = """
SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS person, count(*) AS n_files,
       CAST(sum(length) AS BIGINT) AS total_bytes
FROM face_images GROUP BY 1"""
