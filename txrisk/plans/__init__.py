"""The runnable jobs.

Every job takes a session and the folder of its input tables, and returns its result as a DataFrame. A job that
stores something also takes `out_dir`; without one it writes to a scratch folder that lasts as long as the
application. An output folder takes one writing job at a time.
"""
