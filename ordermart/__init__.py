"""ordermart: sales analytics for a wholesale order business, written as Spark DataFrame jobs.

The library reads eight raw order-system tables (categories, shippers, employees, suppliers, products,
customers, order_headers, order_details), derives a clean sales model from them, and answers business
questions about customers, employees, products, suppliers and revenue trends. Every analysis is a
function from a :class:`~ordermart.sources.model.SalesModel` to a DataFrame, so results stay lazy
until the caller acts on them and Catalyst plans each one as a whole.
"""

from ordermart.sources.model import SalesModel, load_raw_model

__version__ = "0.1.0"

__all__ = ["SalesModel", "load_raw_model"]
