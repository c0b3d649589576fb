"""A word trie with depth-first traversal, so shared prefixes are processed only once."""

from collections.abc import Iterable, Iterator


class Trie:
    """Byte trie. Each node maps the next byte (empty at end of word) to a node or a leaf word."""

    def __init__(self, words: Iterable[bytes]):
        self._root = {}
        for word in words:
            self._insert(word)

    def depth_first(self) -> Iterator[tuple[bytes, int]]:
        """Yield each word and the length of its common prefix with the previous word."""
        stack = [iter(self._root.values())]
        shared_depth = 0
        while stack:
            for child in stack[-1]:
                if isinstance(child, dict):
                    stack.append(iter(child.values()))
                    break
                yield child, shared_depth
                shared_depth = len(stack) - 1
            else:
                stack.pop()
                shared_depth = len(stack) - 1

    def _insert(self, word: bytes) -> None:
        node, depth = self._root, 0
        while (child := node.setdefault(edge := word[depth : depth + 1], word)) != word:
            depth += 1
            if isinstance(child, bytes):
                child = node[edge] = {child[depth : depth + 1]: child}
            node = child
