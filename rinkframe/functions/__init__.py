"""Column expressions used across operators."""

from rinkframe.functions.scalars import *
