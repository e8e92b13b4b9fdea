"""Models for pricing, risk, segmentation, forecasting, recommendations and topics. Random seeds are fixed."""
