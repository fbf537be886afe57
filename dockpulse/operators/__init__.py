"""Analyses implemented as DataFrame transformations.

- Data marts: ``staging``, ``stations``, ``network``, and the ``reports`` built on them.
- Data quality: ``profiling``, ``audit``, ``checks``, ``cleaning``, ``feed`` and ``sketches``.
- Time series: ``readings``, ``outages``, ``coverage``, ``flows``, ``patterns``, ``weather``.
- Geospatial: ``directory``, ``neighbors``, ``areas``, ``dispatch`` and ``routes``.

Parameter names indicate the expected input: ``raw`` comes from ``scan_snapshots``, ``staged`` from
``stage_snapshots``, ``readings`` from ``latest_readings`` and ``series`` from ``reading_series``.
"""
