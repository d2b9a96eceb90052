"""Revenue-funnel analytics on Spark: from dirty CRM and marketing extracts to governed KPIs."""

from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import Settings

__all__ = ["Settings", "Warehouse"]
