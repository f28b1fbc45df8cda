"""DataFrame transformations that make up the revenue model.

Terminology:

* **segment**: a unique combination of all dimensions, identified by ``revenue_key``.
* **holding**: the segments with the same customer levels and product levels.
* **peers**: the segments within a holding that share a revenue type.
* **series**: the full monthly history of a measure, stored in a single column value.
"""
