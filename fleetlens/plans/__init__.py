"""Named jobs: reports, audits and pipeline runs over a folder of tables.

``context``  the input tables of a folder, and the bronze layer derived once.
``reports``  dashboard and board queries over the alert table and the feed.
``audits``   data-quality and delivery audits over bronze and the feed.
``jobs``     one function per job taking (spark, tables_dir).
``sql/``     reference SQL for the jobs SQL can state, used by the tests.
"""
