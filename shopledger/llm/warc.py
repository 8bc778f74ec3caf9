"""WARC archives: writing web pages, and reading records back from any split of a file.

Reading cuts files at every `WARC/1.0` line, in parallel and at any split. A cut may be a record or
text inside a payload that looks like one. Each cut that has a header with a length states where the next record must
start. Only cuts that this chain reaches from the start of their file are records.
Most cuts lead to the very next cut; such runs are joined first. What is left are a few runs for each file,
and pointer jumping follows them: each round doubles the reach of every pointer.

Payloads that hold such a line themselves are put together again from their pieces.

Defined results: a null payload is empty, a null id is an empty one and read as null. Line ends in a URL
become blanks. Repeated rows of the smallest id with a payload are all responses. A record cut
short by the end of its file is left out, as is everything in a file that doesn't start with a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.session import run_dir

MAGIC, END = "WARC/1.0\r\n", "\r\n\r\n"
MIN_SHARED = 100


def write(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each row into files of the new folder `path`, one for each partition.

    Of equal payloads of at least `MIN_SHARED` bytes, only that with the smallest id is stored (a response);
    the others revisit it.
    """
    spark, shared = pages.sparkSession, run_dir(pages.sparkSession, "shared-payloads")
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    same = rows.where(F.col("bytes") >= MIN_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Written first, so that its size is known: a small table is sent to the pages, not the pages to it.
    same.where("n > 1").select("digest", "first").write.parquet(shared)
    rows = rows.join(spark.read.parquet(shared), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page(F.col("id"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        field("WARC-Refers-To", F.when(revisit, page(F.col("first")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.lit("Content-Length: "),
        F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string")),
        F.lit(END),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Text between the magic lines; (file, block, n) names a piece and orders those of a file."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"),
        F.col("value").cast("binary").alias("piece"),
        "value",
    )


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def _cuts(spark: SparkSession, path: str) -> DataFrame:
    """A row for each piece without its text: where it starts, where its successor must start, and its run."""
    head = F.substring_index("value", END, 1)
    skip, size = F.octet_length(head) + len(END), F.octet_length("value")
    length = F.when(skip <= size, _field(head, "Content-Length").try_cast("long"))
    whole = skip + length <= size
    rows = _pieces(spark, path).select(
        "file", "file_size", "block", "n",
        size.alias("size"), skip.alias("skip"), length.alias("length"),
        *(_field(head, name).alias(key) for key, name in (("type", "WARC-Type"), ("record", "WARC-Record-ID"), ("refers", "WARC-Refers-To"), ("url", "WARC-Target-URI"), ("full_length", "WARC-Payload-Length"), ("full_digest", "WARC-Payload-Digest"))),
        F.when(whole, F.sha2(F.substr("piece", skip + 1, length.cast("int")), 256)).alias("digest"),
    )
    order = Window.partitionBy("file").orderBy("block", "n")
    rows = rows.withColumn("start", F.sum(F.col("size") + len(MAGIC)).over(order) - F.col("size") - 2 * len(MAGIC))
    after = F.col("start") + len(MAGIC) + F.col("skip") + F.col("length") + len(END)
    rows = rows.where("start >= 0").withColumn("next", F.when(after <= F.col("file_size"), after))
    broken = F.coalesce((F.lag("next").over(order) != F.col("start")).cast("int"), F.lit(1))
    return rows.withColumn("broken", broken).withColumn("run", F.sum("broken").over(order))


def _reached(cuts: DataFrame, root: str) -> DataFrame:
    """Runs that the chain from the file's start enters, and where: file, run, entry."""
    spark = cuts.sparkSession
    ends = cuts.groupBy("file", "run").agg(F.max_by("next", "start").alias("entry")).where("entry is not null")
    jumps = ends.join(cuts.select("file", F.col("start").alias("entry"), F.col("run").alias("to")), ["file", "entry"]).select("file", "run", "to", "entry")
    reached, k = cuts.where("start = 0").select("file", "run", F.lit(0).cast("long").alias("entry")), 0
    while True:
        jumps.write.parquet(f"{root}/jumps-{k}")
        reached.write.parquet(f"{root}/reached-{k}")
        jumps, reached = spark.read.parquet(f"{root}/jumps-{k}"), spark.read.parquet(f"{root}/reached-{k}")
        if jumps.isEmpty():
            return reached
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = reached.union(further)
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("last_entry"))
        jumps = jumps.join(second, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("last_entry").alias("entry"))
        k += 1


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: page_id, url, record_type, refers_to, payload_bytes and payload_digest.

    Length and digest are those of the stored payload; for a revisit, those that its header gives of the
    payload it revisits.
    """
    root = run_dir(spark, "warc")
    _cuts(spark, path).write.parquet(f"{root}/cuts")
    cuts = spark.read.parquet(f"{root}/cuts")
    entries = _reached(cuts, root)
    records = cuts.join(entries, ["file", "run"]).where("start >= entry and next is not null").drop("entry")
    records.write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    digests = _rejoined(spark, path, cuts, records, root)
    if digests is not None:
        records = records.join(digests, ["file", "start"], "left").withColumn("digest", F.coalesce("digest", "rejoined"))

    def page(value: str) -> Column:
        return F.regexp_extract(value, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    revisit = F.col("type") == "revisit"
    return records.select(
        page("record").alias("page_id"),
        "url",
        F.col("type").alias("record_type"),
        F.when(revisit, page("refers")).alias("refers_to"),
        F.when(revisit, F.col("full_length").try_cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("full_digest", ":", -1)).otherwise(F.col("digest")).alias("payload_digest"),
    )


def _rejoined(spark: SparkSession, path: str, cuts: DataFrame, records: DataFrame, root: str) -> DataFrame | None:
    """Digests of payloads that hold magic lines (file, start, rejoined), or None if there are none."""
    open_records = records.where("digest is null").select("file", F.col("start").alias("owner"), F.col("next").alias("end"), F.col("skip").alias("from"), F.col("length").alias("bytes"))
    if open_records.isEmpty():
        return None
    # The pieces of a record are those from its start to the next record's; each finds the last start before it.
    order = Window.partitionBy("file").orderBy("start")
    marks = cuts.join(open_records.select("file", F.col("owner").alias("start"), "owner", "end", "from", "bytes"), ["file", "start"], "left")
    last = [F.last(c, ignorenulls=True).over(order).alias(c) for c in ("owner", "end", "from", "bytes")]
    marks.select("file", "block", "n", "start", *last).where("start < end").write.parquet(f"{root}/parts")
    parts = spark.read.parquet(f"{root}/parts")
    text = _pieces(spark, path).select("file", "block", "n", "value").join(parts, ["file", "block", "n"])
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MAGIC).cast("binary")
    joined = text.groupBy("file", "owner", "from", "bytes").agg(whole.alias("whole"))
    return joined.select("file", F.col("owner").alias("start"), F.sha2(F.substr("whole", F.col("from") + 1, F.col("bytes").cast("int")), 256).alias("rejoined"))
