"""Path validation that prevents a job from overwriting its own inputs."""

import inspect
from collections.abc import Callable
from functools import wraps

from txrisk.sources import filesystem


def overwrites(*output_params: str) -> Callable[[Callable], Callable]:
    """Declare which parameters of a job are paths that it overwrites.

    Before any read or write, the decorated job raises ValueError if an output path equals or is an
    ancestor of any of its other paths. Every string argument is treated as a path.
    """

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(spark, *args, **kwargs):
            bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
            uris = {
                name: filesystem.get_qualified_uri(spark, value).rstrip("/") + "/"
                for name, value in bound_args.items()
                if isinstance(value, str)
            }
            for output_param in output_params:
                for param, uri in uris.items():
                    if param != output_param and uri.startswith(uris[output_param]):
                        raise ValueError(
                            f"writing {output_param} to {bound_args[output_param]} would erase {param}"
                        )
            return job(spark, *args, **kwargs)

        return wrapper

    return decorator
