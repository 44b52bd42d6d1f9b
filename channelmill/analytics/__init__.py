"""Channel, video, text, comment and audience analytics beyond the ten standard reports."""
