"""Column names and schema definitions for flow data."""

# Flow features in canonical order. "magnitue" matches the spelling in the capture exports, and
# "weight" is a packet statistic, not a sample weight.
FEATURES = tuple("""
    flow_duration header_length protocol_type duration rate srate drate
    fin_flag_number syn_flag_number rst_flag_number psh_flag_number ack_flag_number
    ece_flag_number cwr_flag_number
    ack_count syn_count fin_count urg_count rst_count
    http https dns telnet smtp ssh irc tcp udp dhcp arp icmp igmp ipv llc
    tot_sum min max avg std tot_size iat number magnitue radius covariance variance weight
    """.split())

SAMPLE_COLUMNS = (*FEATURES, "label")

# The benign traffic label, and the label the binary gate assigns to all other traffic.
BENIGN = "BenignTraffic"
ATTACK = "Attack"

SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")

_FEATURE_FIELDS = ", ".join(f"`{name}` double" for name in FEATURES)

LIVE_FLOW_SCHEMA = f"flow_id bigint, sent_at timestamp, {_FEATURE_FIELDS}, label string"
REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, body string"
SCORE_LOG_SCHEMA = (
    "score_id bigint, sent_at timestamp, model_name string, split string, label string, "
    "probs array<struct<label: string, p: double>>"
)
