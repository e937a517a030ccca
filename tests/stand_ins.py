"""Small stand-ins for systems outside, made inside functions so that tasks get them whole."""


def needs_latency():
    """A sink that refuses batches with a record without latency_ms, and fails at every first attempt."""
    class NeedsLatency:
        def send(self, lines, attempt):
            import json
            if attempt == 0:
                raise ConnectionError("busy")
            return all(json.loads(line).get("latency_ms") is not None for line in lines)

    return NeedsLatency()


def to_folder(root):
    """A transport that stores each request body as a file."""
    def send(url, batch_no, body, headers):
        with open(f"{root}/batch-{batch_no}.gz", "wb") as out:
            out.write(body)
        return 200

    return send
