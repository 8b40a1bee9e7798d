"""Text operators that prepare documents for language-model training.

Each operator module takes and returns DataFrames; ``jobs`` applies them to the stored
tables of a folder.  Importing the package makes its functions travel to the Python
workers by value, so executors need not have it installed.
"""

from quotestream.session import ship_python_code

ship_python_code()
