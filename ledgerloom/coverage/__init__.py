"""Line item coverage across companies and detection of equivalent item names."""
