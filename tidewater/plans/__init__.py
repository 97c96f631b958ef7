"""Jobs over a folder of tables: each function takes ``(spark, tables_dir)`` and
returns a DataFrame. Jobs that write (topics, landings, versioned tables) do so under
the session's shared checkpoint folder and return what they wrote, read back."""
