"""Recruitment analytics on Spark.

Three independent areas, each a set of DataFrame -> DataFrame operators plus
jobs that read a folder of landed tables:

* hiring funnel: applicant snapshot + stage log -> funnel reports and
  dashboard measures (:mod:`hiresight.operators.funnel`);
* developer scoring: landed code-hosting API responses -> profile, repository
  and language tables -> activity / diversity scores
  (:mod:`hiresight.operators.ingest`, :mod:`hiresight.operators.scoring`);
* resume screening: resume files x weighted skill taxonomy -> ranked matches
  (:mod:`hiresight.operators.screening`).

Jobs that read a landing folder and write results live in :mod:`hiresight.plans`;
Structured Streaming versions that keep results current as files land live in
:mod:`hiresight.streaming`.
"""

__version__ = "0.1.0"
