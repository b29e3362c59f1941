"""Jobs over a folder of tables: one function per tier step or report.

Every job takes the session and the folder of input tables, reads the tables
it needs, and returns a DataFrame. Jobs that write tables put them in a fresh
folder below the session's shared checkpoint folder and return what they wrote,
read back.
"""
