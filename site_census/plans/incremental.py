"""Named incremental queries: the stream stages run over an inventory folder.

Each query streams one input table of ``base`` with ``availableNow`` and
returns the stage table it maintains.  Checkpoint and output live under the
shared folder in ``streams/<query>/<input location>-v<state version>/gen=<n>``;
calling a query again resumes from its checkpoint and adds nothing for input
already seen.  A
reset (or an output that has gone missing) starts a new generation with a
fresh checkpoint and output, leaving the old one untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from site_census.operators import domains as dom
from site_census.session import shared_root, source_digest
from site_census.sources.tables import read_table
from site_census.streaming import incremental as inc

# To be raised with any change after which old checkpoints or outputs no longer fit.
STATE_VERSION = 3


def stream_home(spark: SparkSession, name: str, base: str, reset: bool = False) -> str:
    """The generation folder a stream query runs in."""
    root = f"{shared_root(spark)}/streams/{name}/{source_digest(base)}-v{STATE_VERSION}"
    return inc.current_generation(spark, root, reset)


def incremental_audit_outcomes(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Fold audit attempts into per-domain outcomes as they arrive; resumable."""
    home = stream_home(spark, "audit_outcomes", base, reset)
    source = inc.table_stream(spark, base, "audit_attempts")
    return inc.audit_outcomes_stream(source, f"{home}/output", f"{home}/checkpoint")


def incremental_page_counts(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Count crawled pages as spider logs arrive; resumable."""
    home = stream_home(spark, "page_counts", base, reset)
    source = inc.table_stream(spark, base, "crawl_logs")
    return inc.page_counts_stream(source, f"{home}/output", f"{home}/checkpoint")


def incremental_subdomain_counts(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Count subdomains as finder output arrives; resumable, and a reset starts over."""
    home = stream_home(spark, "subdomain_counts", base, reset)
    source = inc.table_stream(spark, base, "subdomain_results")
    return inc.subdomain_counts_stream(source, f"{home}/output", f"{home}/checkpoint")


def incremental_dns_profile(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Keep the latest capture per DNS question as output arrives; profile every name with an SOA question."""
    home = stream_home(spark, "dns_latest", base, reset)
    source = inc.table_stream(spark, base, "dns_responses")
    latest = inc.latest_dns_stream(source, f"{home}/output", f"{home}/checkpoint")
    return inc.profiles_from_latest(latest)


def incremental_registration(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Parse registration responses as they arrive; each link keeps the fields of its earliest saved one."""
    home = stream_home(spark, "registration", base, reset)
    source = inc.table_stream(spark, base, "rdap_responses")
    return inc.registration_stream(source, f"{home}/output", f"{home}/checkpoint")


def incremental_throttle_flags(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Flag throttled look-up attempts as answers arrive in any order; resumable."""
    home = stream_home(spark, "throttle_flags", base, reset)
    source = inc.table_stream(spark, base, "rdap_responses")
    return inc.throttle_flags_stream(source, f"{home}/output", f"{home}/checkpoint")


def incremental_domain_links(spark: SparkSession, base: str, reset: bool = False) -> DataFrame:
    """Add each new domain of arriving list archives to the domain table once."""
    home = stream_home(spark, "domain_links", base, reset)
    servers = dom.rdap_server_rows(read_table(spark, base, "rdap_bootstrap"))
    source = inc.table_stream(spark, base, "list_archives")
    return inc.domain_links_stream(source, servers, f"{home}/output", f"{home}/checkpoint")
