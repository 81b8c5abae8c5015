"""Commands that run individual batch jobs on user-supplied files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from flintmill.cli.commands import (
    FILE_FORMATS,
    CommandGroup,
    argument,
    at_least_one,
    path,
)
from flintmill.graph import pagerank as ranks
from flintmill.operators import sequences, text
from flintmill.operators.cleaning import snake_case_columns
from flintmill.plans.flights.regressors import train_delay_forest
from flintmill.plans.genomics.expression import read_study_files, write_rank_products
from flintmill.plans.genomics.sequences import rank_kmers
from flintmill.plans.invoices.inputs import read_invoice_csv
from flintmill.plans.invoices.products import aggregate_by_colour
from flintmill.plans.invoices.sales import aggregate_invoices
from flintmill.plans.movies.popularity import rank_by_ratings
from flintmill.plans.staff.exports import count_young_respondents, write_desk_report
from flintmill.plans.topics.access_logs import count_referrers
from flintmill.plans.topics.repo_events import count_staff_pushes
from flintmill.sources.files import delimited_options, read_files
from flintmill.sources.text_files import (
    read_csv_column,
    read_documents,
    read_lines,
    read_numbered_lines,
)

commands = CommandGroup()

_SINGLE_LINE = argument(
    "--single-line",
    "no field holds a line break, so many tasks can share a large file",
    action="store_false",
    dest="multi_line",
)


@commands.command(
    argument("employees", "employee records as Parquet", type=path),
    argument("folder", "where to keep the CSV report", type=path),
    argument("--config", "a JSON file that holds steps_per_floor"),
)
def desk_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report each employee's name and the number of steps to their desk."""
    return write_desk_report(spark, options.employees, options.folder, options.config)


@commands.command(
    argument("input", "CSV files whose header names age and country", type=path),
    _SINGLE_LINE,
)
def respondents(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count respondents under 40 per country."""
    return count_young_respondents(spark, options.input, multi_line=options.multi_line)


@commands.command(
    argument("input", "plain or gzip log files in the combined format", type=path)
)
def referrers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count hits per referring site."""
    return count_referrers(read_lines(spark, options.input))


@commands.command(
    argument("events", "code-hosting events as JSON lines", type=path),
    argument("staff", "a text file with one login per line", type=path),
    argument("output", "where to write the counts", type=path),
    argument("format", "the format of the counts", choices=FILE_FORMATS),
)
def push_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count push events per listed employee."""
    staff = read_lines(spark, options.staff).withColumnRenamed("raw_line", "login")
    return count_staff_pushes(read_lines(spark, options.events), staff)


@commands.command(
    argument("input", "invoice lines as CSV with a header", type=path), _SINGLE_LINE
)
def invoice_totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Aggregate and validate each invoice."""
    return aggregate_invoices(
        read_invoice_csv(spark, options.input, options.multi_line)
    )


@commands.command(
    argument("input", "invoice lines as CSV with a header", type=path),
    argument("--country", "report on this country only"),
    _SINGLE_LINE,
)
def colour_totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sum units sold by country and product colour."""
    invoice_lines = read_invoice_csv(spark, options.input, options.multi_line)
    return aggregate_by_colour(invoice_lines, options.country)


@commands.command(
    argument("n", "how many movies to list", type=at_least_one),
    argument("input", "ratings with a column movie_id or movieId", type=path),
    argument(
        "--input-format", "the ratings' format", choices=FILE_FORMATS, default="parquet"
    ),
)
def top_movies(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the top N movies by number of ratings."""
    if options.input_format == "csv":
        ratings = read_csv_column(spark, options.input, "movie_id")
    else:
        ratings = snake_case_columns(
            read_files(spark, options.input, options.input_format)
        )
    return rank_by_ratings(
        ratings.withColumn("movie_id", ratings["movie_id"].cast("long")), options.n
    )


@commands.command(
    argument("input", "text files", type=path),
    argument("min_length", "the fewest characters in a word", type=at_least_one),
    argument(
        "min_count", "the fewest occurrences of a reported word", type=at_least_one
    ),
)
def word_count(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count words that meet the minimum length and frequency."""
    lines = read_lines(spark, options.input)
    return text.count_words(lines, "raw_line", options.min_length, options.min_count)


@commands.command(
    argument("input", "a folder with one text file per document", type=path),
    argument(
        "--min-length", "the fewest characters in a word", type=at_least_one, default=3
    ),
)
def tf_idf(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute TF-IDF scores for the words in each document."""
    documents = read_documents(spark, options.input)
    return text.compute_tf_idf(documents, "file_name", "text", options.min_length)


@commands.command(argument("input", "a folder of FASTA files", type=path))
def fasta_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count DNA bases and sequences in FASTA files."""
    return sequences.count_fasta_letters(read_lines(spark, options.input), "raw_line")


@commands.command(argument("input", "a folder of FASTQ files", type=path))
def fastq_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count DNA bases and reads in FASTQ files."""
    lines = read_numbered_lines(spark, options.input)
    return sequences.count_fastq_letters(lines, "raw_line", "line_no")


@commands.command(
    argument("input", "a folder of .fasta and .fastq files", type=path),
    argument("k", "the length of the substrings", type=at_least_one),
    argument("n", "how many to list per format", type=at_least_one),
)
def top_kmers(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the N most frequent k-mers per file format."""
    return rank_kmers(read_numbered_lines(spark, options.input), [options.k], options.n)


@commands.command(
    argument("input", "a folder with one gene,value text file per study", type=path),
    argument("folder", "where to keep the resulting text", type=path),
)
def rank_product(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute each gene's rank product across studies."""
    return write_rank_products(read_study_files(spark, options.input), options.folder)


@commands.command(
    argument("input", "text files with a source and a target on each line", type=path),
    argument("steps", "how many steps to take", type=at_least_one),
    argument("--separator", "what stands between source and target", default=","),
)
def pagerank(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute PageRank for the vertices of a directed graph."""
    csv_options = delimited_options(options.separator)
    edges = read_files(
        spark, options.input, "csv", "src string, dst string", **csv_options
    )
    return ranks.pagerank(edges.dropna(), options.steps)


@commands.command(
    argument("input", "flight records as Parquet", type=path),
    argument(
        "folder", "where to keep the model, its report and its importances", type=path
    ),
    argument("--trees", "the number of trees", type=at_least_one, default=20),
    argument("--depth", "their greatest depth", type=at_least_one, default=5),
)
def train_forest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a random forest to predict flight arrival delays."""
    flights = read_files(spark, options.input)
    return train_delay_forest(flights, options.trees, options.depth, options.folder)
