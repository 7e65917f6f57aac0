"""Extract staff records, academic ranks and estimated ages from saved school web pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)

from statloom.functions.text import (
    to_absolute_url,
    empty_to_null,
    first_line,
    extract_labelled_field,
    smallest_number,
    strip,
    title_case,
)
from statloom.operators.markup import Element, extract_from_html
from statloom.operators.profile import jarque_bera_test
from statloom.operators.ranking import first_per_group, add_row_numbers
from statloom.scratch import materialize, materialize_with_metrics, scratch_path
from statloom.session import run_concurrently, ensure_parallelism
from statloom.sources.documents import read_pages
from statloom.sources.outputs import materialize_and_export, publish_csv
from statloom.sources.tables import read_table

SITE_PREFIX = "/computing"
# Ages are estimated as of AGE_IN_YEAR, assuming a first degree at the typical graduation age.
AGE_IN_YEAR, GRADUATION_AGE = 2020, 23


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest fetch with non-null HTML per URL, deduplicating on metadata to avoid sorting the HTML."""
    fetched_df = pages.filter(col("html").isNotNull())
    latest_df = first_per_group(
        fetched_df.drop("html"), ["url"], [desc("fetched_at"), desc("page_id")]
    )
    return fetched_df.join(latest_df.select("page_id"), "page_id", "left_semi")


def staff_entries(pages: DataFrame) -> DataFrame:
    """Parse directory pages into one row per staff entry, with name, rank, area and links."""
    blocks_schema = "array<struct<heading: string, paragraph: string, text: string, links: array<array<string>>>>"
    parsed_df = pages.filter(_may_contain_class("faculty-list")).withColumn(
        "blocks", extract_from_html("html", _extract_staff_entries, blocks_schema)
    )
    entries = parsed_df.select(
        "page_id", "url", posexplode("blocks").alias("position", "block")
    )

    heading_parts = split("block.heading", ",")
    links = col("block.links")
    selected_links = (
        when(size(links) == 1, links[0])
        .when(size(get(links, 1)) > 0, links[1])
        .otherwise(get(links, 2))
    )
    fields = {
        "full_name": title_case(strip(get(heading_parts, 0))),
        "job_rank": title_case(strip(first_line(get(heading_parts, 1)))),
        "area": coalesce(
            *[
                extract_labelled_field(col("block")[field], "Area:")
                for field in ("paragraph", "text")
            ]
        ),
        "profile": to_absolute_url(get(selected_links, 0), "url", SITE_PREFIX),
        "homepage": to_absolute_url(get(selected_links, 1), "url", SITE_PREFIX),
    }
    cleaned_columns = [
        empty_to_null(value).alias(name) for name, value in fields.items()
    ]
    return entries.select(
        "page_id", (col("position") + 1).alias("entry_no"), *cleaned_columns
    )


def profiles(pages: DataFrame) -> DataFrame:
    """Parse profile pages from a batch or streaming DataFrame, replacing HTML with ``full_name, grad_year, age``."""
    profile_schema = "struct<name: string, paragraphs: string, lists: string>"
    parsed_df = pages.filter(col("html").rlike("<[hH]1")).withColumn(
        "facts", extract_from_html("html", _extract_profile_fields, profile_schema)
    )
    grad_year = coalesce(
        *[smallest_number(col("facts")[field]) for field in ("paragraphs", "lists")]
    )
    return (
        parsed_df.filter(col("facts.name").isNotNull())
        .withColumns({"full_name": strip("facts.name"), "grad_year": grad_year})
        .withColumn("age", AGE_IN_YEAR + GRADUATION_AGE - col("grad_year"))
        .drop("html", "facts")
    )


def age_distribution(pages: DataFrame, output: str) -> DataFrame:
    """Write the staff and graduation year tables as CSV, and count staff with a profile link by age."""
    pages = get_latest_pages(pages)
    staff, grad_years = run_concurrently(
        pages.sparkSession,
        [
            lambda: publish_csv(staff_entries(pages), f"{output}/staff"),
            lambda: publish_csv(
                profiles(pages).select("url", "full_name", "grad_year", "age"),
                f"{output}/grad_years",
            ),
        ],
    )
    linked_profiles = (
        staff.select(col("profile").alias("url"))
        .dropna()
        .distinct()
        .join(grad_years, "url", "left")
    )
    age_counts, totals = materialize_with_metrics(
        linked_profiles.groupBy("age").agg(count("*").alias("n_people")),
        known=expr("sum(if(age IS NULL, 0, n_people))"),
        unknown=expr("sum(if(age IS NULL, n_people, 0))"),
    )
    return age_counts.dropna().withColumns(
        {
            "share": col("n_people") / lit(totals["known"]),
            "n_unknown": lit(totals["unknown"]).cast("long"),
        }
    )


def extract_staff(spark: SparkSession, pages_path: str, output: str) -> DataFrame:
    """Read a directory of saved pages, write the staff and graduation year tables, and return the age distribution."""
    return age_distribution(materialize(read_pages(spark, pages_path)), output)


def faculty_table_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract staff entries from every fetched directory page, write them as CSV and return them."""
    return publish_csv(
        staff_entries(_read_faculty_pages(spark, data_dir)),
        output or scratch_path(spark, "staff"),
    )


def faculty_grad_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract name, earliest graduation year and estimated age per fetched profile, with optional CSV export."""
    return materialize_and_export(
        profiles(_read_faculty_pages(spark, data_dir)).select(
            "page_id", "full_name", "grad_year", "age"
        ),
        output,
    )


def faculty_age_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the age distribution of staff linked from the latest directory pages."""
    return age_distribution(
        _read_faculty_pages(spark, data_dir), output or scratch_path(spark, "faculty")
    )


def faculty_age_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Jarque-Bera normality test on staff ages."""
    return jarque_bera_test(
        faculty_age_distribution(spark, data_dir), "age", "n_people"
    )


def faculty_rank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staff count and missing homepage rate per job rank from the latest directory pages."""
    rank_stats = (
        staff_entries(get_latest_pages(_read_faculty_pages(spark, data_dir)))
        .fillna("unknown", ["job_rank"])
        .groupBy("job_rank")
        .agg(
            count("*").alias("n_entries"),
            count_if(col("homepage").isNull()).alias("n_no_homepage"),
        )
        .withColumn("no_homepage_pct", 100 * col("n_no_homepage") / col("n_entries"))
    )
    numbered_df, _ = add_row_numbers(
        materialize(rank_stats), [desc("n_entries"), "job_rank"], "place", start=1
    )
    return numbered_df.withColumn("place", col("place").cast("int"))


def _read_faculty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "faculty_pages"))


def _may_contain_class(class_name: str) -> Column:
    """Build a cheap prefilter to skip parsing most pages, allowing for class names encoded with HTML entities."""
    return col("html").contains(class_name) | col("html").rlike(
        r"(?i)class\s*=[^<>]*&#"
    )


def _extract_staff_entries(page: Element) -> list[dict]:
    containers = page.find_all("div", "faculty-list")
    entries = []
    for block in dict.fromkeys(
        block for container in containers for block in container.find_all("div", "text")
    ):
        if headings := block.find_all("h4"):
            paragraphs = block.find_all("p")
            links = [
                [
                    a.attributes["href"]
                    for a in p.find_all("a")
                    if "href" in a.attributes
                ]
                for p in paragraphs
            ]
            first_paragraph = paragraphs[0].text if paragraphs else None
            entries.append(
                {
                    "heading": headings[0].text,
                    "paragraph": first_paragraph,
                    "text": block.text,
                    "links": links,
                }
            )
    return entries


def _extract_profile_fields(page: Element) -> dict:
    name_headings = [
        headings[0]
        for title in page.find_all("div", "title", "section")
        if (headings := title.find_all("h1"))
    ]
    fields = {"name": name_headings[-1].text if name_headings else None}
    if education := next(
        (
            heading.parent
            for heading in page.find_all("h2")
            if heading.text == "Education"
        ),
        None,
    ):
        fields["paragraphs"] = " ".join(
            paragraph.text for paragraph in education.find_all("p")
        )
        fields["lists"] = " ".join(ul.text for ul in education.find_all("ul"))
    return fields
