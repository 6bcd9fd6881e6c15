"""Jobs: operators bound to concrete input tables.

Each job takes the session, the folder holding the input tables and, where it
writes files, an output folder (a fresh folder under the shared root when not
given).  It returns its result as a DataFrame; jobs that write files return
the written output read back.
"""
