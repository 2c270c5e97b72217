"""Spark jobs that enrich large inventories of internet domain names.

The package turns domain list archives and captured look-up answers
(registration/RDAP documents, resolver output, subdomain finder output, spider
logs, stored web pages and accessibility audits) into one enriched table per
inventory, and answers the reports a data team runs on it.  Every job is a
DataFrame plan; Python runs on executors only to unpack zip archives and to
parse HTML anchors.

Layout:

* ``functions``  - column expressions shared by the jobs (stripping, URLs, JSON).
* ``sources``    - readers and writers: archives, tables, CSV, exports, loads.
* ``operators``  - the stage jobs: domains, registration, DNS, subdomains,
  pages, link graph, audits, inventory reports and analytics.
* ``plans``      - named queries: each reads a folder of tables and returns a
  DataFrame, composing the operators.
* ``streaming``  - the same stages run incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
