"""All jobs by function name, for tools and tests that run them generically.

A job is a public function of a plans module whose first two parameters are
``spark`` and ``root``.
"""

from __future__ import annotations

import inspect

from tickerlens.plans import archive, forecast, insight, market, news, pages, rates


def _is_job(fn) -> bool:
    if not callable(fn):
        return False
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "root"]


JOBS = {
    name: getattr(module, name)
    for module in (rates, news, market, pages, archive, forecast, insight)
    for name in dir(module)
    if not name.startswith("_")
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and _is_job(getattr(module, name))
}
