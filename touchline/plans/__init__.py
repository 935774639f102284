"""The jobs: one function per question, over DataFrames or a table folder."""
