"""Models trained on warehouse and lake data: view prediction, spam, recommendations, segmentation and topics."""
