"""camtrail: Spark analytics for traffic-camera object detections.

Cameras publish one JSON message per video frame holding the tracked boxes of
that frame.  camtrail decodes those messages (batch or Structured Streaming),
flattens them to one row per tracked box, keeps a key-value view of the latest
detections with expiry, and derives motion, trajectory, quality, presence and
anomaly tables from them.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Catalyst expressions; the ``plans`` package wires them to
tables on disk.
"""

__version__ = "0.1.0"
